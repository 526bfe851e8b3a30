-- uses: collate_movements, kept_entries
WITH moved AS (
    SELECT id AS transactionid, count(*) AS n, max(paid_amount) AS paid, min(createdat) AS earliest,
        list(merchantid) AS payees
    FROM collate_movements
    WHERE id IS NOT NULL
    GROUP BY id
), booked AS (
    SELECT transactionid, count(*) AS n, sum(gross_gbp) AS gross, min(createdat) AS earliest,
        list(merchantid) AS payees
    FROM kept_entries
    GROUP BY transactionid
)
SELECT transactionid,
    CASE
        WHEN b.n IS NULL AND paid > 0 THEN 'no_entry'
        WHEN m.n IS NULL THEN 'no_movement'
        WHEN NOT list_has_all(m.payees, b.payees) THEN 'merchant_mismatch'
    END AS break_type,
    coalesce(m.n, 0) AS movements, coalesce(b.n, 0) AS entries, coalesce(gross, 0) AS gross_gbp,
    least(m.earliest, b.earliest) AS first_seen,
    CAST(DATE '2021-01-01' - CAST(first_seen AS DATE) AS INTEGER) AS age_days
FROM moved m FULL JOIN booked b USING (transactionid)
WHERE break_type IS NOT NULL
