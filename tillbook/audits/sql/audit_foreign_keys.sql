-- uses: name_mappings
WITH children (child, parent, orphan_value) AS (
    SELECT 'payments.merchantid', 'merchant', merchantid FROM payments
    UNION ALL SELECT 'settlements.merchantid', 'merchant', merchantid FROM settlements
    UNION ALL SELECT 'ledger.merchantid', 'merchant', merchantid FROM ledger
    UNION ALL SELECT 'merchant_routes._sdc_source_key_id', 'merchant', _sdc_source_key_id
    FROM merchant_routes
    UNION ALL SELECT 'chain_transactions.paymentid', 'movement', paymentid FROM chain_transactions
    UNION ALL SELECT 'ledger.transactionid', 'movement', transactionid FROM ledger
    UNION ALL SELECT 'chain_transactions.addressid', 'address', addressid FROM chain_transactions
    UNION ALL SELECT 'destinations._sdc_source_key__id', 'transfer', _sdc_source_key__id
    FROM destinations
    UNION ALL SELECT 'merchants.issuerentityid', 'entity', issuerentityid FROM merchants
    UNION ALL SELECT 'merchants.merchantname', 'name', merchantname FROM merchants
), parents (parent, orphan_value) AS (
    SELECT 'merchant', id FROM merchants
    UNION ALL SELECT 'movement', id FROM payments
    UNION ALL SELECT 'movement', transactionid FROM settlements
    UNION ALL SELECT 'address', id FROM addresses
    UNION ALL SELECT 'transfer', _id FROM chain_transactions
    UNION ALL SELECT 'entity', entityid FROM legal_entities
    UNION ALL SELECT 'name', manual_name FROM name_mappings
)
SELECT child, orphan_value, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
