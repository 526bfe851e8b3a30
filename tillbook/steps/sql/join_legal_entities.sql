-- uses: collate_movements
SELECT c.id, merchantid, entityname AS legal_entity
FROM collate_movements c
LEFT JOIN merchants m ON m.id = merchantid
LEFT JOIN legal_entities ON entityid = issuerentityid
