-- uses: payment_fact, kept_entries
WITH booked AS (
    SELECT transactionid, sum(coalesce(gross_gbp, 0)) AS gross,
        gross - sum(coalesce(cost_gbp, 0)) AS net
    FROM kept_entries
    GROUP BY transactionid
)
SELECT transactionid, count(*) AS fact_rows, count(DISTINCT vendor) AS vendors,
    count(DISTINCT transaction_type) AS transaction_types, gross AS ledger_gross_gbp,
    net AS ledger_net_gbp, gross * (fact_rows - 1) AS overstated_gross_gbp,
    net * (fact_rows - 1) AS overstated_net_gbp
FROM booked JOIN payment_fact ON paymentid = transactionid
GROUP BY transactionid, gross, net
HAVING fact_rows > 1
