WITH waits AS (
    SELECT maincurrency, provider, CAST(date_trunc('month', p.createdat) AS DATE) AS month,
        greatest(epoch_us(minedtimestamp) - epoch_us(p.createdat), 0) / 1e6 AS wait
    FROM payments p JOIN chain_transactions ON paymentid = id
    WHERE state = 'confirmed' AND minedtimestamp IS NOT NULL AND p.createdat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY minedtimestamp, _id) = 1
), ranked AS (
    SELECT *, 100 * count(*) OVER (peers ORDER BY wait) // count(*) OVER peers AS reached
    FROM waits
    WINDOW peers AS (PARTITION BY maincurrency, provider, month)
)
SELECT maincurrency, provider, month, count(*) AS payments,
    count(*) FILTER (wait > 3600) AS over_an_hour, min(wait) FILTER (reached >= 50) AS p50_seconds,
    min(wait) FILTER (reached >= 90) AS p90_seconds, min(wait) FILTER (reached >= 99) AS p99_seconds
FROM ranked
GROUP BY ALL
