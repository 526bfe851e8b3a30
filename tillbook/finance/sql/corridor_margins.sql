-- uses: priced_movements
SELECT sourcecurrency, targetcurrency, CAST(date_trunc('month', createdat) AS DATE) AS month,
    count(*) AS movements, sum(source_amount * source_rate) AS deposit_gbp,
    sum(target_amount * target_rate) AS exit_gbp, deposit_gbp - exit_gbp AS spread_gbp,
    if(deposit_gbp > 0, spread_gbp / deposit_gbp, NULL) AS spread_share,
    sum(target_amount * source_quote) AS published_exit_gbp
FROM priced_movements
WHERE paid_amount > 0 AND sourcecurrency <> targetcurrency
    AND source_amount * source_rate * target_amount * target_rate IS NOT NULL
GROUP BY sourcecurrency, targetcurrency, month
