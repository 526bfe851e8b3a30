-- uses: wallet_edges
WITH RECURSIVE reached (wallet, hops, nearest_flagged) USING KEY (wallet) AS (
    SELECT DISTINCT flagged, 0, flagged
    FROM (
        SELECT unnest(sources) AS flagged FROM chain_transactions
        WHERE state = 'rejected' AND direction = 'incoming'
    )
    WHERE flagged IS NOT NULL
    UNION ALL
    SELECT payee, min(hops) + 1, min(nearest_flagged)
    FROM reached JOIN wallet_edges ON payer = wallet
    WHERE payee NOT IN (SELECT wallet FROM recurring.reached)
    GROUP BY payee
)
FROM reached
