-- uses: merchant_running_balance
WITH queued AS (
    SELECT *,
        sum(abs(delta)) OVER (
            PARTITION BY merchantid, currency, delta > 0 ORDER BY createdat, kind, id
        ) AS high,
        high - abs(delta) AS low
    FROM merchant_running_balance
    WHERE if(kind = 'receipt', delta > 0, delta < 0)
), shared AS (
    SELECT merchantid, currency, r.id AS receipt_id, o.kind AS outflow_kind, o.id AS outflow_id,
        least(r.high, o.high) - greatest(r.low, o.low) AS amount,
        CAST(CAST(o.createdat AS DATE) - CAST(r.createdat AS DATE) AS INTEGER) AS held_days
    FROM queued r JOIN queued o USING (merchantid, currency)
    WHERE r.delta > 0 AND o.delta < 0 AND amount > 0
), rests AS (
    SELECT merchantid, currency, id AS receipt_id,
        delta - (SELECT coalesce(sum(s.amount), 0) FROM shared s WHERE s.receipt_id = id) AS amount
    FROM queued WHERE delta > 0
    UNION ALL BY NAME
    SELECT merchantid, currency, kind AS outflow_kind, id AS outflow_id, -delta - (
        SELECT coalesce(sum(s.amount), 0) FROM shared s
        WHERE s.outflow_kind = kind AND s.outflow_id = id
    ) AS amount
    FROM queued WHERE delta < 0
)
FROM shared UNION ALL BY NAME FROM rests WHERE amount > 0
