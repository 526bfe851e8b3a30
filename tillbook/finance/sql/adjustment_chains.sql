-- Walks outward from the roots; whatever is never reached lies in or before a loop.
-- uses: judged_ledger
WITH RECURSIVE pointers AS (
    SELECT transactionid, min(fields[5]) AS target
    FROM judged_ledger
    WHERE fields[5] NOT IN ('', transactionid)
    GROUP BY transactionid
), rooted (transactionid, root_id, hops) AS (
    SELECT transactionid, target, 1 FROM pointers
    WHERE target NOT IN (SELECT transactionid FROM pointers)
    UNION ALL
    SELECT p.transactionid, root_id, hops + 1
    FROM pointers p JOIN rooted r ON target = r.transactionid
)
SELECT transactionid, root_id, hops,
    CASE
        WHEN root_id IS NULL THEN 'cycle'
        WHEN root_id IN (SELECT id FROM payments) THEN 'payment'
        WHEN root_id IN (SELECT transactionid FROM settlements) THEN 'settlement'
        ELSE 'unknown'
    END AS root_kind
FROM pointers LEFT JOIN rooted USING (transactionid)
