-- uses: kept_entries
WITH sized AS (
    SELECT DISTINCT id, transactionid,
        CAST(round(abs(CAST(exact_amount AS DECIMAL(28, 14)) * exact_rate), 2) * 100 AS BIGINT)
            AS pence
    FROM kept_entries
    WHERE gross_sign IS NOT NULL AND gross_gbp IS NOT NULL
), lined_up AS (
    SELECT *, CAST(sum(pence) OVER (ORDER BY id) AS BIGINT) AS cumulative_pence FROM sized
)
SELECT *, (cumulative_pence + 25000) // 50000 - (cumulative_pence - pence + 25000) // 50000 AS hits
FROM lined_up
WHERE hits > 0
