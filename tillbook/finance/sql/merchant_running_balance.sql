-- uses: numeric_texts
WITH completed AS (
    FROM payments WHERE lower(status) IN ('paid', 'credit', 'overpaid', 'underpaid')
), flows (kind, id, merchantid, currency, createdat, raw) AS (
    SELECT 'payout', id, merchantid, sourcecurrency, createdat, sourceamount
    FROM completed WHERE lower(type) = 'payout'
    UNION ALL SELECT 'receipt', id, merchantid, targetcurrency, createdat, targetamount
    FROM completed WHERE lower(type) IS DISTINCT FROM 'payout'
    UNION ALL SELECT 'settlement', id, merchantid, currency, createdat, amount
    FROM settlements WHERE lower(internalstatus) = 'completed'
)
SELECT kind, id, merchantid, currency, createdat,
    CAST(if(kind = 'receipt', exact, -exact) AS DECIMAL(38, 8)) AS delta,
    sum(delta) OVER (PARTITION BY merchantid, currency ORDER BY createdat, kind, id) AS balance
FROM flows JOIN numeric_texts USING (raw)
WHERE merchantid IS NOT NULL AND currency IS NOT NULL AND createdat IS NOT NULL
