-- uses: exact_entries, gbp_rates
WITH flows AS (
    SELECT currency, CAST(createdat AS DATE) AS day,
        sum(if(side = 'credit', amount, -amount)) AS flow
    FROM exact_entries
    WHERE verdict = 'kept' AND entry_type = 'FX' AND side IN ('credit', 'debit')
        AND currency IS NOT NULL AND createdat IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT currency,
        CAST(unnest(generate_series(opened, (SELECT max(day) FROM flows), INTERVAL 1 DAY)) AS DATE)
            AS day
    FROM (SELECT currency, min(day) AS opened FROM flows GROUP BY currency)
), held AS (
    SELECT currency, day, coalesce(flow, 0) AS net_flow,
        sum(flow) OVER (PARTITION BY currency ORDER BY day) AS holding,
        (SELECT arg_max(r.rate, dateday) FROM gbp_rates r WHERE code = currency AND dateday <= day)
            AS rate
    FROM calendar LEFT JOIN flows USING (currency, day)
)
SELECT *, holding * rate AS value_gbp,
    (holding - net_flow) * (rate - lag(rate) OVER (PARTITION BY currency ORDER BY day))
        AS revaluation_gbp
FROM held
