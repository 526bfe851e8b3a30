-- uses: latest_documents
SELECT _id AS _sdc_source_key__id, side,
    CAST(generate_subscripts(wallets, 1) - 1 AS INTEGER) AS _sdc_level_0_id,
    unnest(wallets) AS address
FROM (
    SELECT _id, 'source' AS side, sources AS wallets FROM latest_documents
    UNION ALL SELECT _id, 'destination', destinations FROM latest_documents
)
