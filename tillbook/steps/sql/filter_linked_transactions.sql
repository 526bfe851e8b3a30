FROM chain_transactions WHERE paymentid IS NOT NULL
