-- Payments with the amount that they asked for in GBP.
-- uses: numeric_texts, gbp_rates
SELECT payments.*, number * rate AS value_gbp
FROM payments
LEFT JOIN numeric_texts ON raw = sourceamount
LEFT JOIN gbp_rates ON code = sourcecurrency AND dateday = CAST(createdat AS DATE)
