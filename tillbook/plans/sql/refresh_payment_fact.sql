-- uses: payment_fact
WITH loaded AS (
    SELECT id, loadedat FROM payments
    UNION ALL SELECT transactionid, loadedat FROM settlements
    UNION ALL SELECT paymentid, loadedat FROM chain_transactions
)
SELECT *, EXISTS (
    FROM loaded WHERE loadedat >= TIMESTAMP '2020-12-01' AND id IS NOT DISTINCT FROM paymentid
) AS refreshed
FROM payment_fact
