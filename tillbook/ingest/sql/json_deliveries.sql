-- The deliveries whose body is a JSON object.
SELECT * FROM (
    SELECT deliveryid, receivedat, TRY_CAST(body AS JSON) AS doc FROM transaction_documents
)
WHERE json_type(doc) = 'OBJECT'
