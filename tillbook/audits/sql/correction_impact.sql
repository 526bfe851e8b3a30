-- uses: payment_fact, payment_fact_corrected, revenue_fact, revenue_fact_corrected
WITH figures (moment, figure, published, corrected) AS (
    SELECT createdat, unnest(['volume', 'exit']), unnest([volume_gbp, exit_amount_gbp]), NULL
    FROM payment_fact
    UNION ALL
    SELECT createdat, unnest(['volume', 'exit']), NULL, unnest([volume_gbp, exit_amount_gbp])
    FROM payment_fact_corrected
    UNION ALL
    SELECT datetime, unnest(['gross', 'cost']), unnest([gross_revenue_in_gbp, cost_in_gbp]), NULL
    FROM revenue_fact
    UNION ALL
    SELECT datetime, unnest(['gross', 'cost']), NULL, unnest([gross_gbp, cost_gbp])
    FROM revenue_fact_corrected
)
SELECT CAST(date_trunc('month', moment) AS DATE) AS month, figure,
    coalesce(sum(published), 0) AS published_gbp, coalesce(sum(corrected), 0) AS corrected_gbp,
    published_gbp - corrected_gbp AS overstated_gbp
FROM figures
GROUP BY month, figure
