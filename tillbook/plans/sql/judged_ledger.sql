-- Ledger rows with the fields of their remarks and the outcome of each scope rule.
WITH ruled AS (
    SELECT *, upper(transactiontype) AS entry_type, string_split(remarks || '####', '#') AS fields,
        merchantid IS NULL OR starts_with(merchantid, 'xx') AS test_merchant,
        if(
            paymentmethod IS NULL,
            remarks IS NULL,
            paymentmethod NOT IN ('CRYPTO', 'CRYPTO_DEPOSIT', 'CRYPTO_PAYMENT', 'CRYPTO_PAYOUT')
        ) AS not_crypto,
        transactionid IS NULL OR transactionid IN (
            '00000000-0000-0000-0000-000000000000', 'ffffffff-ffff-ffff-ffff-ffffffffffff'
        ) AS bad_id,
        (entry_type IS NULL OR entry_type IN ('NETWORK_FEE', 'NETWORK_INTERNAL'))
            AND (createdat IS NULL OR year(createdat) < 2020) AS before_cutover
    FROM ledger
)
SELECT *,
    CASE
        WHEN test_merchant THEN 'test_merchant'
        WHEN not_crypto THEN 'not_crypto'
        WHEN bad_id THEN 'bad_id'
        WHEN before_cutover THEN 'before_cutover'
        ELSE 'kept'
    END AS verdict
FROM ruled
