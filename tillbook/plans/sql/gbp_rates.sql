-- Final daily rates into GBP.
SELECT targetcurrency AS code, dateday, CAST(rate AS DOUBLE) AS rate,
    CAST(rawinverseamount AS DOUBLE) AS quote, rate AS exact_rate
FROM fx_rates
WHERE basecurrency = 'GBP' AND rawinverseamount IS NOT NULL
