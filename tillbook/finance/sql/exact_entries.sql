-- Each ledger entry with a numeric amount, once, rounded to 8 decimals.
-- uses: judged_ledger, numeric_texts
SELECT DISTINCT id, transactionid, entry_type, CAST(exact AS DECIMAL(38, 8)) AS amount, currency,
    lower(debitcredit) AS side, createdat, merchantid, verdict
FROM judged_ledger l JOIN numeric_texts ON raw = l.amount
