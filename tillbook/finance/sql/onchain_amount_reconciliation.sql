-- uses: numeric_texts
WITH completed AS (
    SELECT id AS paymentid, if(lower(type) = 'payout', targetcurrency, sourcecurrency) AS currency,
        if(abs(exact) < 1000000000000000000, exact, NULL) AS expected
    FROM payments
    LEFT JOIN numeric_texts ON raw = if(lower(type) = 'payout', targetamount, paidamount)
    WHERE lower(status) IN ('paid', 'credit', 'overpaid', 'underpaid')
), real_transfers AS (
    SELECT _id, paymentid, currency AS token, repeat('0', 19) || amount AS digits,
        CASE WHEN regexp_full_match(amount, '\d+') AND decimals BETWEEN 0 AND 18 THEN TRY_CAST(
            left(digits, len(digits) - decimals) || '.' || right(digits, decimals)
            AS DECIMAL(36, 18)
        ) END AS worth
    FROM chain_transactions
    WHERE state = 'confirmed' AND istestnet IS NOT TRUE AND issandbox IS NOT TRUE
)
SELECT paymentid, currency, expected, count(_id) AS transfers,
    coalesce(sum(worth) FILTER (token = currency), 0) AS onchain, onchain - expected AS difference,
    if(
        expected IS NULL OR count(worth) FILTER (token = currency) < transfers,
        'unknown',
        ['short', 'match', 'over'][sign(difference) + 2]
    ) AS verdict
FROM completed LEFT JOIN real_transfers USING (paymentid)
GROUP BY paymentid, currency, expected
