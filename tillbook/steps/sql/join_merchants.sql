-- uses: collate_movements, merchant_dimension
SELECT id, merchantid, client, legal_entity, vendor
FROM collate_movements LEFT JOIN merchant_dimension USING (merchantid)
