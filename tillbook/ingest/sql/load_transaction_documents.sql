-- uses: json_deliveries
SELECT * FROM (
    SELECT deliveryid, doc ->> '/_id/$oid' AS _id, TRY_CAST(doc ->> '__v' AS INTEGER) AS __v,
        doc ->> 'id' AS id, doc ->> 'merchantId' AS merchantid, doc ->> 'amount' AS amount,
        TRY_CAST(doc ->> 'decimals' AS INTEGER) AS decimals, doc ->> 'txHash' AS txhash,
        doc ->> 'vendorExternalId' AS vendorexternalid, doc ->> 'addressId' AS addressid,
        doc ->> 'walletId' AS walletid, doc ->> 'accountId' AS accountid,
        doc ->> 'currency' AS currency, doc ->> 'mainCurrency' AS maincurrency,
        TRY_CAST(doc ->> 'isTestnet' AS BOOLEAN) AS istestnet,
        TRY_CAST(doc ->> 'isSandbox' AS BOOLEAN) AS issandbox,
        doc ->> 'direction' AS direction, doc ->> 'provider' AS provider,
        doc ->> 'product' AS product, doc ->> 'state' AS state, doc ->> 'confidence' AS confidence,
        [(w ->> 'address') FOR w IN TRY_CAST(doc -> '/details/sources' AS JSON[])] AS sources,
        [(w ->> 'address') FOR w IN TRY_CAST(doc -> '/details/destinations' AS JSON[])]
            AS destinations,
        TRY_CAST(doc ->> '/minedTimestamp/$date' AS TIMESTAMP) AS minedtimestamp,
        doc ->> '/payment/$oid' AS payment, doc ->> 'paymentId' AS paymentid,
        TRY_CAST(doc ->> '/createdAt/$date' AS TIMESTAMP) AS createdat,
        TRY_CAST(doc ->> '/updatedAt/$date' AS TIMESTAMP) AS updatedat
    FROM json_deliveries
    WHERE json_type(doc, '/_id/$oid') = 'VARCHAR'
)
WHERE _id <> '' AND updatedat IS NOT NULL
