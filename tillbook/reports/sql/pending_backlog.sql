WITH waits AS (
    SELECT maincurrency, createdat, if(state = 'pending', TIMESTAMP 'infinity', updatedat) AS ends
    FROM chain_transactions
    WHERE ends > createdat AND maincurrency IS NOT NULL
), counted AS (
    SELECT *, (
        SELECT count(*) FROM waits o
        WHERE o.maincurrency = w.maincurrency
            AND o.createdat <= w.createdat AND o.ends > w.createdat
    ) AS waiting
    FROM waits w
)
SELECT maincurrency, CAST(createdat AS DATE) AS day, count(*) AS started,
    max(waiting) AS peak_waiting, first(createdat ORDER BY waiting DESC, createdat) AS peak_at
FROM counted
GROUP BY ALL
