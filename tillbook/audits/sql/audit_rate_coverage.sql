-- uses: collate_movements, kept_entries
WITH needs AS (
    SELECT sourcecurrency AS currency, CAST(createdat AS DATE) AS day, true AS is_movement
    FROM collate_movements
    UNION ALL SELECT currency, CAST(createdat AS DATE), false FROM kept_entries
)
SELECT currency, day,
    CASE
        WHEN currency IS NULL OR day IS NULL THEN 'no_key'
        WHEN dateday IS NULL THEN 'no_row'
        WHEN rawinverseamount IS NULL THEN 'provisional'
        ELSE 'no_rate'
    END AS reason,
    count(*) FILTER (is_movement) AS movements, count(*) FILTER (NOT is_movement) AS entries
FROM needs
LEFT JOIN fx_rates ON basecurrency = 'GBP' AND targetcurrency = currency AND dateday = day
WHERE rate IS NULL OR rawinverseamount IS NULL
GROUP BY ALL
