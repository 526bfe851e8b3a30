-- uses: merchant_calendar
SELECT *, sum(net_gbp) OVER (PARTITION BY cohort ORDER BY month_no) / cohort_size AS lifetime_gbp
FROM (
    SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no,
        count(*) AS cohort_size, count(gross) AS active, active / cohort_size AS retention,
        coalesce(sum(gross - cost), 0) AS net_gbp
    FROM merchant_calendar
    GROUP BY cohort, month_no
)
