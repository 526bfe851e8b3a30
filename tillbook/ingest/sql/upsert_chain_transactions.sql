-- uses: load_transaction_documents
SELECT _id, __v, paymentid, addressid, txhash, state, merchantid, amount, decimals, currency,
    maincurrency, direction, provider, istestnet, issandbox, sources, minedtimestamp, createdat,
    updatedat,
    CASE
        WHEN deliveryid IS NULL THEN 'unchanged'
        WHEN bool_or(deliveryid IS NULL) OVER (PARTITION BY _id) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (FROM chain_transactions UNION ALL BY NAME FROM load_transaction_documents)
QUALIFY row_number() OVER (
    PARTITION BY _id ORDER BY updatedat DESC, __v DESC, deliveryid DESC NULLS FIRST
) = 1
