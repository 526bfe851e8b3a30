-- uses: kept_entries, merchant_dimension
WITH judged AS (
    SELECT *,
        CASE
            WHEN NOT starts_with(merchantid, 'PM-00CR') THEN 'other_product'
            WHEN merchantid IN (
                SELECT merchantid FROM merchant_dimension WHERE contains(lower(client), 'demo')
            ) THEN 'demo_client'
            WHEN transactionid IN (
                SELECT paymentid FROM chain_transactions
                WHERE state = 'confirmed' AND (istestnet OR issandbox)
            ) THEN 'test_chain'
        END AS reason
    FROM kept_entries
)
SELECT reason, merchantid, CAST(date_trunc('month', createdat) AS DATE) AS month,
    count(*) AS entries, sum(coalesce(gross_gbp, 0)) AS gross_gbp,
    sum(coalesce(cost_gbp, 0)) AS cost_gbp
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
