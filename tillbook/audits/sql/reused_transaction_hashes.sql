SELECT maincurrency, lower(txhash) AS txhash, count(*) AS records,
    list(DISTINCT paymentid ORDER BY paymentid) AS paymentids,
    count(DISTINCT merchantid) AS merchants, min(createdat) AS first_seen,
    max(createdat) AS last_seen
FROM chain_transactions
WHERE state = 'confirmed' AND direction = 'incoming'
    AND txhash IS NOT NULL AND paymentid IS NOT NULL
GROUP BY ALL
HAVING records > 1
