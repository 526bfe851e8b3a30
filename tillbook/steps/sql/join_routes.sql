-- uses: collate_movements
SELECT c.id, merchantid, vendor
FROM collate_movements c
LEFT JOIN merchants m ON m.id = merchantid
LEFT JOIN merchant_routes ON _sdc_source_key_id = m.id
