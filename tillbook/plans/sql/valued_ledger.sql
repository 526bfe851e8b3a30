-- Every ledger row, in scope or not, with its value and its part in revenue and cost.
-- uses: judged_ledger, numeric_texts, gbp_rates
SELECT l.* REPLACE (number AS amount), exact AS exact_amount, exact_rate, gross_sign,
    number * rate AS amount_gbp,
    if(gross_sign IS NULL, 0, gross_sign * amount_gbp) AS gross_gbp,
    if(entry_type = 'NETWORK_INTERNAL', amount_gbp, 0) AS cost_gbp
FROM judged_ledger l
LEFT JOIN numeric_texts ON raw = l.amount
LEFT JOIN gbp_rates ON code = currency AND dateday = CAST(createdat AS DATE)
LEFT JOIN (
    VALUES ('FEE', 1), ('NETWORK_FEE', 1), ('NETWORK_FEE_COVERAGE', 1), ('TOPUP_EXTERNAL', 1),
        ('FEE_REFUND', -1), ('NETWORK_FEE_REFUND', -1), ('TRANSFER_EXTERNAL', -1)
) signs (entry_type, gross_sign) USING (entry_type)
