-- uses: kept_entries
WITH placed AS (
    SELECT *, (
        SELECT min(maincurrency) FROM chain_transactions
        WHERE state = 'confirmed' AND paymentid = transactionid
    ) AS chain
    FROM kept_entries
    WHERE createdat IS NOT NULL AND entry_type IN (
        'NETWORK_FEE', 'NETWORK_FEE_COVERAGE', 'NETWORK_FEE_REFUND', 'NETWORK_INTERNAL'
    )
)
SELECT chain, CAST(date_trunc('week', createdat) AS DATE) AS week,
    count(DISTINCT transactionid) AS transaction_count, sum(coalesce(gross_gbp, 0)) AS charged_gbp,
    sum(coalesce(cost_gbp, 0)) AS cost_gbp,
    charged_gbp - sum(coalesce(cost_gbp, 0)) AS margin_gbp,
    if(sum(cost_gbp) > 0, charged_gbp / sum(cost_gbp), NULL) AS recovery
FROM placed
GROUP BY chain, week
