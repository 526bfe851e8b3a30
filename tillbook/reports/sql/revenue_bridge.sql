-- uses: merchant_calendar
SELECT month, sum(coalesce(before, 0)) AS opening_gbp,
    sum(if(month = cohort, gross, 0)) AS new_gbp,
    sum(if(month > cohort AND before IS NULL, coalesce(gross, 0), 0)) AS returned_gbp,
    sum(if(gross > before, gross - before, 0)) AS growth_gbp,
    sum(if(gross < before, gross - before, 0)) AS shrink_gbp,
    sum(if(gross IS NULL, coalesce(-before, 0), 0)) AS lost_gbp,
    sum(coalesce(gross, 0)) AS closing_gbp
FROM (
    SELECT *, lag(gross) OVER (PARTITION BY merchantid ORDER BY month) AS before
    FROM merchant_calendar
)
GROUP BY month
