-- Every amount in the sources that is a decimal number, with its value.
SELECT raw, CAST(trim(raw) AS DOUBLE) AS number, TRY_CAST(trim(raw) AS DECIMAL(38, 18)) AS exact
FROM (
    SELECT amount AS raw FROM ledger
    UNION SELECT amount FROM settlements
    UNION SELECT unnest([sourceamount, paidamount, overpaidamount, underpaidamount, targetamount])
    FROM payments
)
WHERE regexp_full_match(trim(raw, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
