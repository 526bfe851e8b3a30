-- uses: revenue_fact_corrected
SELECT *, if(volume_gbp > 0, net_gbp / volume_gbp, NULL) AS take_rate,
    sum(net_gbp) OVER (PARTITION BY client, year(month) ORDER BY month) AS ytd_net_gbp
FROM (
    SELECT client, CAST(date_trunc('month', datetime) AS DATE) AS month,
        count(*) AS transaction_count, sum(COLUMNS('_gbp$'))
    FROM revenue_fact_corrected
    WHERE datetime IS NOT NULL
    GROUP BY ALL
)
