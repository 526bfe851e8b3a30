SELECT _id AS _sdc_source_key__id,
    CAST(generate_subscripts(sources, 1) - 1 AS INTEGER) AS _sdc_level_0_id,
    unnest(sources) AS address
FROM chain_transactions
