-- uses: upsert_chain_transactions, unnest_document_wallets
WITH changed AS (SELECT _id FROM upsert_chain_transactions WHERE action <> 'unchanged')
SELECT * FROM destinations ANTI JOIN changed ON _id = _sdc_source_key__id
UNION ALL
SELECT * EXCLUDE (side) FROM unnest_document_wallets SEMI JOIN changed ON _id = _sdc_source_key__id
WHERE side = 'destination'
