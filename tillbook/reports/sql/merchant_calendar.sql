-- Every month from each merchant's first through the ledger's last; idle ones have null figures.
-- uses: merchant_months
WITH spans AS (
    SELECT merchantid, min(month) AS cohort, max(max(month)) OVER () AS latest
    FROM merchant_months
    GROUP BY merchantid
), calendar AS (
    SELECT merchantid, cohort,
        CAST(unnest(generate_series(cohort, latest, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans
)
SELECT * FROM calendar LEFT JOIN merchant_months USING (merchantid, month)
