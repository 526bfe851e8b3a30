-- Each transaction's newest valid document.
-- uses: load_transaction_documents
SELECT * FROM load_transaction_documents
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC, __v DESC, deliveryid DESC) = 1
