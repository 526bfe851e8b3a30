-- uses: name_mappings
SELECT id AS merchantid, merchantname, coalesce(registered_company_name, merchantname) AS client,
    entityname AS legal_entity, vendor
FROM merchants
LEFT JOIN merchant_routes ON _sdc_source_key_id = id
LEFT JOIN legal_entities ON entityid = issuerentityid
LEFT JOIN name_mappings ON manual_name = merchantname
