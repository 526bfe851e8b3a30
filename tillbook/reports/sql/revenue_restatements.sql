-- uses: kept_entries
SELECT *, sum(change_gbp) OVER (PARTITION BY month ORDER BY known_on) AS net_to_date_gbp,
    known_on > last_day(month) AS after_close
FROM (
    SELECT CAST(date_trunc('month', createdat) AS DATE) AS month,
        greatest(CAST(loadedat AS DATE), last_day(createdat)) AS known_on, count(*) AS entries,
        sum(coalesce(gross_gbp, 0) - coalesce(cost_gbp, 0)) AS change_gbp
    FROM kept_entries
    WHERE createdat IS NOT NULL
    GROUP BY ALL
)
