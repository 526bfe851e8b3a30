-- uses: numeric_texts
SELECT transactionid AS id, createdat, 'settlement' AS type, '' AS payment_method,
    lower(internalstatus) AS status, number AS paid_amount, number AS source_amount,
    currency AS sourcecurrency, number AS target_amount, currency AS targetcurrency,
    merchantid, accountid
FROM settlements LEFT JOIN numeric_texts ON raw = amount
