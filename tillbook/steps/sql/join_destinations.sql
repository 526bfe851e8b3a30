SELECT _id, __v, paymentid, state, txhash, (
    SELECT d.address FROM destinations d WHERE _sdc_source_key__id = _id AND _sdc_level_0_id = __v
) AS address
FROM chain_transactions
