-- uses: wallet_edges
WITH RECURSIVE wallets AS (
    SELECT wallet, (SELECT count(*) FROM wallet_edges WHERE payee = wallet) AS in_degree,
        (SELECT count(*) FROM wallet_edges WHERE payer = wallet) AS out_degree,
        count(*) OVER () AS n
    FROM (SELECT payer AS wallet FROM wallet_edges UNION SELECT payee FROM wallet_edges)
), scores (wallet, in_degree, out_degree, n, pass, score) AS (
    SELECT *, 0, 1 / n FROM wallets
    UNION ALL
    SELECT wallet, in_degree, out_degree, n, pass + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(out_degree = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT payee, sum(score / out_degree) AS received
        FROM scores JOIN wallet_edges ON payer = wallet
        GROUP BY payee
    ) ON payee = wallet
    WHERE pass < 10
)
SELECT wallet, in_degree, out_degree, score FROM scores WHERE pass = 10
