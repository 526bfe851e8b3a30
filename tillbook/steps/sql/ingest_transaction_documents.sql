-- uses: load_transaction_documents
SELECT deliveryid, receivedat, typed.* EXCLUDE (deliveryid)
FROM load_transaction_documents typed JOIN transaction_documents USING (deliveryid)
