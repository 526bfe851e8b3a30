-- uses: numeric_texts
WITH charges AS (
    SELECT DISTINCT id, transactionid, currency, number AS charge
    FROM ledger JOIN numeric_texts ON raw = amount
    WHERE upper(transactiontype) = 'FEE'
), charged AS (
    SELECT id, merchantid, sourcecurrency, number, (
        SELECT coalesce(sum(charge), 0) FROM charges
        WHERE transactionid = p.id AND currency = sourcecurrency
    ) AS fee
    FROM payments p JOIN numeric_texts ON raw = sourceamount
    WHERE lower(status) IN ('paid', 'credit') AND sourcecurrency IS NOT NULL AND number > 0
), usual AS (
    SELECT merchantid, median(fee / number) AS usual_rate
    FROM charged
    GROUP BY merchantid
    HAVING count(*) >= 5 AND usual_rate > 0
)
SELECT id, merchantid, sourcecurrency, fee, fee / number AS fee_rate, usual_rate,
    fee - usual_rate * number AS gap, if(fee_rate > usual_rate, 'over', 'under') AS verdict
FROM charged JOIN usual USING (merchantid)
WHERE fee_rate NOT BETWEEN 0.5 * usual_rate AND 1.5 * usual_rate
