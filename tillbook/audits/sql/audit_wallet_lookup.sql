SELECT _id, paymentid, __v, count(_sdc_level_0_id) AS destination_count,
    max(address) FILTER (_sdc_level_0_id = __v) AS reported_wallet,
    max(address) FILTER (_sdc_level_0_id = 0) AS first_wallet,
    CASE
        WHEN destination_count = 0 THEN 'no_destinations'
        WHEN count(*) FILTER (_sdc_level_0_id = __v) = 0 THEN 'no_position'
        WHEN reported_wallet IS NULL THEN 'null_address'
        WHEN reported_wallet IS DISTINCT FROM first_wallet THEN 'other_wallet'
    END AS problem
FROM chain_transactions LEFT JOIN destinations ON _sdc_source_key__id = _id
WHERE state = 'confirmed' AND paymentid IS NOT NULL
GROUP BY _id, paymentid, __v
HAVING problem IS NOT NULL
