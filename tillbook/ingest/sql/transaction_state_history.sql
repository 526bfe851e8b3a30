-- uses: load_transaction_documents
WITH counted AS (
    SELECT _id, updatedat, state FROM load_transaction_documents
    QUALIFY row_number() OVER (PARTITION BY _id, updatedat ORDER BY __v DESC, deliveryid DESC) = 1
), starts AS (
    SELECT * FROM counted
    WINDOW life AS (PARTITION BY _id ORDER BY updatedat)
    QUALIFY row_number() OVER life = 1 OR lag(state) OVER life IS DISTINCT FROM state
)
SELECT _id, CAST(row_number() OVER life AS INTEGER) AS period_no, state, updatedat AS valid_from,
    lead(updatedat) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY _id ORDER BY updatedat)
