WITH lags AS (
    SELECT *, (epoch_us(loadedat) - epoch_us(written)) / 1e6 AS lag
    FROM (
        SELECT 'payments', loadedat, createdat FROM payments
        UNION ALL SELECT 'settlements', loadedat, createdat FROM settlements
        UNION ALL SELECT 'chain_transactions', loadedat, updatedat FROM chain_transactions
        UNION ALL SELECT 'ledger', loadedat, createdat FROM ledger
    ) loaded (source_table, loadedat, written)
)
SELECT source_table, CAST(loadedat AS DATE) AS load_day, count(*) AS row_count,
    count(*) - count(written) AS undated_rows, count(*) FILTER (lag > 86400) AS late_rows,
    median(lag) AS median_lag, max(lag) AS max_lag, max(written) AS newest
FROM lags
GROUP BY ALL
