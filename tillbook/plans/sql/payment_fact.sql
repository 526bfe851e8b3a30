-- uses: priced_movements, transaction_rollup, merchant_dimension
SELECT id AS paymentid, createdat, lower(coalesce(topup_mark, type)) AS transaction_type,
    payment_method AS sub_type, status, paid_amount AS volume, sourcecurrency AS volume_currency,
    paid_amount * source_rate AS volume_gbp, source_amount * source_rate AS deposit_amount_gbp,
    source_amount AS deposit_amount, sourcecurrency AS deposit_currency,
    target_amount * source_quote AS exit_amount_gbp, target_amount AS exit_amount,
    targetcurrency AS exit_currency, merchantid, client, legal_entity, vendor, txhash, txhash_count,
    wallet_address, accountid
FROM priced_movements
LEFT JOIN transaction_rollup r ON r.paymentid = id
LEFT JOIN merchant_dimension USING (merchantid)
WHERE contains(lower(client), 'demo') IS NOT TRUE
