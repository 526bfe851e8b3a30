SELECT id, debitcredit, if(debitcredit = 'CREDIT', currency, NULL) AS credit_currency,
    if(debitcredit = 'DEBIT', currency, NULL) AS debit_currency
FROM ledger
