-- uses: numeric_texts
WITH records AS (
    SELECT 'payments' AS source_table, id, MAP {
        'createdat': CAST(createdat AS VARCHAR), 'merchantid': merchantid,
        'sourceamount': sourceamount, 'targetamount': targetamount, 'paidamount': paidamount,
        'overpaidamount': overpaidamount, 'underpaidamount': underpaidamount,
        'sourcecurrency': sourcecurrency, 'targetcurrency': targetcurrency
    } AS cells
    FROM payments
    UNION ALL
    SELECT source_table, id, MAP {
        'createdat': CAST(createdat AS VARCHAR), 'merchantid': merchantid,
        'transactionid': transactionid, 'amount': amount, 'currency': currency
    }
    FROM (
        SELECT 'settlements' AS source_table, * FROM settlements
        UNION ALL BY NAME SELECT 'ledger' AS source_table, * FROM ledger
    )
), cells AS (
    SELECT source_table, id, unnest(map_keys(cells)) AS column_name,
        unnest(map_values(cells)) AS raw_value
    FROM records
), judged AS (
    SELECT DISTINCT source_table, id, column_name,
        CASE
            WHEN raw_value IS NULL THEN if(column_name LIKE '%paidamount', NULL, 'missing')
            WHEN column_name LIKE '%amount' AND number IS NULL THEN 'unreadable'
            WHEN column_name LIKE '%amount' AND number < 0 THEN 'negative'
            WHEN column_name LIKE '%currency'
                AND raw_value NOT IN (SELECT targetcurrency FROM fx_rates) THEN 'unknown_currency'
        END AS problem,
        raw_value
    FROM cells LEFT JOIN numeric_texts ON raw = raw_value
)
SELECT * FROM judged WHERE problem IS NOT NULL
