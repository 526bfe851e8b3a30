-- uses: json_deliveries
WITH RECURSIVE nodes (deliveryid, receivedat, path, node) AS (
    SELECT deliveryid, receivedat, CAST(NULL AS VARCHAR), doc FROM json_deliveries
    UNION ALL
    SELECT deliveryid, receivedat,
        if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, member.key)),
        coalesce(member.value, JSON 'null')
    FROM nodes, json_each(node) member
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node))
    END AS json_type,
    count(DISTINCT deliveryid) AS documents, min(receivedat) AS first_seen,
    max(receivedat) AS last_seen
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
