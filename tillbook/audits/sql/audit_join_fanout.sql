-- uses: collate_movements, transaction_rollup, name_mappings
WITH known AS (
    SELECT merchantid, merchantname, issuerentityid
    FROM collate_movements JOIN merchants ON merchants.id = merchantid
), found (lookup, key_value, matches) AS (
    SELECT 'transactions', id, (SELECT count(*) FROM transaction_rollup WHERE paymentid = id)
    FROM collate_movements
    UNION ALL
    SELECT unnest(['routes', 'entities', 'client_names']), merchantid, unnest([
        (SELECT count(*) FROM merchant_routes WHERE _sdc_source_key_id = merchantid),
        (SELECT count(*) FROM legal_entities WHERE entityid = issuerentityid),
        (SELECT count(*) FROM name_mappings WHERE manual_name = merchantname)
    ])
    FROM known
)
SELECT lookup, key_value, matches, count(*) AS movements, count(*) * (matches - 1) AS extra_rows
FROM found
WHERE matches > 1
GROUP BY lookup, key_value, matches
