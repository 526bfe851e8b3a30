-- uses: priced_movements
WITH days AS (
    SELECT merchantid, CAST(createdat AS DATE) AS day, count(*) AS movements,
        count(*) - count(paid_amount * source_rate) AS unvalued,
        sum(coalesce(paid_amount * source_rate, 0)) AS volume_gbp
    FROM priced_movements
    WHERE createdat IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, sum(if(d.day - e.day < 7, e.volume_gbp, 0)) AS volume_7d_gbp,
    sum(if(d.day - e.day < 30, e.volume_gbp, 0)) AS volume_30d_gbp,
    sum(if(d.day - e.day >= 30, e.volume_gbp, 0)) AS previous_30d_gbp
FROM days d JOIN days e ON e.merchantid = d.merchantid AND d.day - e.day BETWEEN 0 AND 59
GROUP BY ALL
