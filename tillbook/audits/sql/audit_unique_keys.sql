-- uses: name_mappings
SELECT check_name, key_value, if(key_value IS NULL, 'null_key', 'repeated') AS problem,
    count(*) AS row_count
FROM (
    SELECT 'payments.id', id FROM payments
    UNION ALL SELECT 'settlements.id', id FROM settlements
    UNION ALL SELECT 'settlements.transactionid', transactionid FROM settlements
    UNION ALL SELECT 'chain_transactions._id', _id FROM chain_transactions
    UNION ALL SELECT 'addresses.id', id FROM addresses
    UNION ALL SELECT 'merchants.id', id FROM merchants
    UNION ALL SELECT 'ledger.id', id FROM ledger
    UNION ALL SELECT 'legal_entities.entityid', entityid FROM legal_entities
    UNION ALL SELECT 'client_names.manual_name', manual_name FROM name_mappings
    UNION ALL SELECT 'destinations', _sdc_source_key__id || '|' || _sdc_level_0_id FROM destinations
    UNION ALL SELECT 'merchant_routes', _sdc_source_key_id || '|' || vendor FROM merchant_routes
    UNION ALL SELECT 'fx_rates', concat_ws('|', dateday, basecurrency, targetcurrency) FROM fx_rates
) held (check_name, key_value)
GROUP BY check_name, key_value
HAVING key_value IS NULL OR row_count > 1
