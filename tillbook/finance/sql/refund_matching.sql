-- uses: exact_entries
SELECT r.id, r.transactionid, r.currency, r.amount,
    first(e.id ORDER BY e.createdat DESC, e.id DESC) FILTER (e.entry_type <> r.entry_type)
        AS charge_id,
    sum(if(e.entry_type <> r.entry_type, e.amount, 0)) AS charged,
    sum(if(e.entry_type = r.entry_type, e.amount, 0)) AS refunded,
    greatest(refunded - charged, 0) AS excess
FROM exact_entries r JOIN exact_entries e USING (transactionid, currency)
WHERE r.entry_type IN ('FEE_REFUND', 'NETWORK_FEE_REFUND') AND e.createdat <= r.createdat
    AND r.entry_type IN (e.entry_type, e.entry_type || '_REFUND')
GROUP BY r.id, r.transactionid, r.currency, r.amount
