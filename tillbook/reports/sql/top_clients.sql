-- uses: revenue_fact_corrected
WITH profitable AS (
    SELECT legal_entity, CAST(date_trunc('quarter', datetime) AS DATE) AS quarter, client,
        sum(net_gbp) AS net
    FROM revenue_fact_corrected
    WHERE datetime IS NOT NULL AND client IS NOT NULL
    GROUP BY ALL
    HAVING round(net, 2) > 0
), shares AS (
    SELECT *, net / sum(net) OVER (PARTITION BY legal_entity, quarter) AS share FROM profitable
)
SELECT legal_entity, quarter, CAST(row_number() OVER league AS INTEGER) AS place, client,
    net AS net_gbp, share, sum(share) OVER league AS cumulative_share
FROM shares
WINDOW league AS (PARTITION BY legal_entity, quarter ORDER BY round(net, 2) DESC, client)
QUALIFY place <= 10
