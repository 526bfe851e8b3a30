-- The entries in scope with everything that the revenue fact takes from them.
-- uses: kept_entries
SELECT e.id, transactionid, createdat, entry_type, amount, currency, debitcredit, merchantid,
    accountid, amount_gbp,
    if(debitcredit = 'CREDIT', currency, NULL) AS credit_currency,
    if(debitcredit = 'DEBIT', currency, NULL) AS debit_currency,
    fields[3] AS subtype, fields[5] AS paymentid,
    if(len(fields) > 5, 'adjustment', NULL) AS pl_type, merchantname,
    gross_sign, gross_gbp, cost_gbp
FROM kept_entries e LEFT JOIN merchants m ON m.id = if(len(fields) > 5, fields[2], NULL)
