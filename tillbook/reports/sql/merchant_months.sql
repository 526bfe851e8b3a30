-- Revenue and cost of each merchant in each month in which it has an entry.
-- uses: kept_entries
SELECT merchantid, CAST(date_trunc('month', createdat) AS DATE) AS month,
    sum(coalesce(gross_gbp, 0)) AS gross, sum(coalesce(cost_gbp, 0)) AS cost
FROM kept_entries
WHERE createdat IS NOT NULL
GROUP BY ALL
