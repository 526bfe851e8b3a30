-- uses: judged_ledger
WITH adjustments AS (
    SELECT DISTINCT id, transactionid, createdat, nullif(fields[2], '') AS named_merchantid,
        nullif(fields[3], '') AS subtype, nullif(fields[5], '') AS named_id, verdict
    FROM judged_ledger
    WHERE contains(remarks, '#')
)
SELECT a.* EXCLUDE (verdict), merchantname,
    CASE
        WHEN named_id IS NULL THEN 'none'
        WHEN p.id IS NOT NULL THEN 'payment'
        WHEN named_id IN (SELECT transactionid FROM settlements) THEN 'settlement'
        WHEN named_id IN (SELECT transactionid FROM ledger) THEN 'ledger'
        ELSE 'unknown'
    END AS target,
    p.merchantid = named_merchantid AS merchant_agrees, verdict = 'kept' AS in_scope
FROM adjustments a
LEFT JOIN merchants m ON m.id = named_merchantid
LEFT JOIN payments p ON p.id = named_id
