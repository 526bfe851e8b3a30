-- uses: payment_fact, revenue_fact
SELECT model, CAST(date_trunc('month', moment) AS DATE) AS month, count(*) AS row_count,
    count(DISTINCT id) AS id_count, sum(gbp) AS total_gbp, count(*) - count(gbp) AS unvalued_rows
FROM (
    SELECT 'payment_fact', paymentid, createdat, volume_gbp FROM payment_fact
    UNION ALL SELECT 'revenue_fact', transactionid, datetime, net_revenue_in_gbp FROM revenue_fact
) published (model, id, moment, gbp)
GROUP BY ALL
