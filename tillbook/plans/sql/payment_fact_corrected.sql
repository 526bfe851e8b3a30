-- uses: priced_movements, payment_transfers, name_mappings
WITH per_payment AS (
    SELECT paymentid AS id, max(topup_mark) AS topup_mark, count(txhash) AS txhash_count,
        string_agg(txhash, ', ' ORDER BY txhash) AS txhash,
        string_agg(wallet, ', ' ORDER BY wallet) AS wallet_address
    FROM payment_transfers
    GROUP BY ALL
), per_merchant AS (
    SELECT id AS merchantid,
        coalesce((
            SELECT min(registered_company_name) FROM name_mappings WHERE manual_name = merchantname
        ), merchantname) AS client,
        (SELECT min(entityname) FROM legal_entities WHERE entityid = issuerentityid)
            AS legal_entity,
        (
            SELECT string_agg(DISTINCT vendor, ', ' ORDER BY vendor)
            FROM merchant_routes WHERE _sdc_source_key_id = id
        ) AS vendor
    FROM merchants
)
SELECT id AS paymentid, createdat, lower(coalesce(topup_mark, type)) AS transaction_type,
    payment_method AS sub_type, status, paid_amount AS volume, sourcecurrency AS volume_currency,
    paid_amount * source_rate AS volume_gbp, source_amount * source_rate AS deposit_amount_gbp,
    source_amount AS deposit_amount, sourcecurrency AS deposit_currency,
    target_amount * target_rate AS exit_amount_gbp, target_amount AS exit_amount,
    targetcurrency AS exit_currency, merchantid, client, legal_entity, vendor, txhash, txhash_count,
    wallet_address, accountid
FROM priced_movements LEFT JOIN per_payment USING (id) LEFT JOIN per_merchant USING (merchantid)
WHERE contains(lower(client), 'demo') IS NOT TRUE
