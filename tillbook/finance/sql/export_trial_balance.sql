-- uses: exact_entries
WITH months AS (
    SELECT merchantid, currency, CAST(date_trunc('month', createdat) AS DATE) AS month,
        count(*) AS entries, sum(if(side = 'credit', amount, 0)) AS credits,
        sum(if(side = 'debit', amount, 0)) AS debits
    FROM exact_entries
    WHERE createdat IS NOT NULL AND side IN ('credit', 'debit')
    GROUP BY ALL
)
SELECT merchantid, currency, month, entries,
    coalesce(sum(credits - debits) OVER (
        PARTITION BY merchantid, currency ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS opening,
    credits, debits, opening + credits - debits AS closing
FROM months
