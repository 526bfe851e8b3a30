-- Confirmed transactions of payments, each with its top-up mark and its wallet.
-- uses: flag_topups
SELECT _id, paymentid, txhash,
    (SELECT topup_mark FROM flag_topups WHERE id = addressid) AS topup_mark,
    (
        SELECT address FROM destinations WHERE _sdc_source_key__id = _id AND _sdc_level_0_id = __v
    ) AS wallet
FROM chain_transactions
WHERE state = 'confirmed' AND paymentid IS NOT NULL
