-- uses: kept_entries, gbp_rates
WITH months AS (
    SELECT currency, CAST(date_trunc('month', createdat) AS DATE) AS month,
        sum(gross_sign * amount) AS gross_units, sum(gross_gbp) AS gross_gbp
    FROM kept_entries
    WHERE gross_sign IS NOT NULL AND amount_gbp IS NOT NULL AND currency <> 'GBP'
    GROUP BY ALL
), priced AS (
    SELECT *, (
        SELECT avg(rate) FROM gbp_rates
        WHERE code = currency AND date_diff('month', dateday, month) = 1
    ) AS prior_rate
    FROM months
)
SELECT *, gross_units * prior_rate AS constant_gbp, gross_gbp - constant_gbp AS rate_effect_gbp
FROM priced
