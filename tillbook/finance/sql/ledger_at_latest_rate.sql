-- uses: kept_entries, gbp_rates
SELECT id, currency, createdat, dateday AS rate_day,
    CAST(CAST(createdat AS DATE) - dateday AS INTEGER) AS rate_age_days, amount * rate AS amount_gbp
FROM (SELECT DISTINCT id, currency, createdat, amount FROM kept_entries)
ASOF LEFT JOIN (FROM gbp_rates WHERE rate IS NOT NULL)
    ON code = currency AND CAST(createdat AS DATE) >= dateday
