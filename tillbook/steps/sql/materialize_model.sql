-- uses: priced_movements
SELECT * EXCLUDE (source_rate, source_quote, target_rate), paid_amount * source_rate AS volume_gbp,
    source_amount * source_rate AS deposit_amount_gbp,
    target_amount * source_quote AS exit_amount_gbp
FROM priced_movements
