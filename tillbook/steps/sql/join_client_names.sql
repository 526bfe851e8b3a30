-- uses: collate_movements, name_mappings
SELECT c.id, merchantid, merchantname, registered_company_name
FROM collate_movements c
LEFT JOIN merchants m ON m.id = merchantid
LEFT JOIN name_mappings ON manual_name = merchantname
