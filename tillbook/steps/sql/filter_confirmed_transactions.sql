FROM chain_transactions WHERE state = 'confirmed'
