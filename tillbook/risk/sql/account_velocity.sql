-- uses: valued_payments
WITH pairs AS (
    SELECT p.id, accountid, p.createdat, e.value_gbp, e.sourcecurrency,
        (epoch_us(p.createdat) - epoch_us(e.createdat)) / 1e6 AS age
    FROM payments p JOIN valued_payments e USING (accountid)
    WHERE e.createdat <= p.createdat
)
SELECT id, accountid, createdat, count(*) FILTER (age < 86400) AS payments_24h,
    coalesce(sum(value_gbp) FILTER (age < 86400), 0) AS value_24h_gbp,
    count(DISTINCT sourcecurrency) FILTER (age < 86400) AS currencies_24h,
    min(age) FILTER (age > 0) AS seconds_since_previous
FROM pairs
GROUP BY ALL
