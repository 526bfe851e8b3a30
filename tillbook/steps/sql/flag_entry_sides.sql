SELECT id, debitcredit, if(debitcredit ILIKE 'credit', 1, 0) AS credit_entries,
    if(debitcredit ILIKE 'debit', 1, 0) AS debit_entries
FROM ledger
