-- uses: revenue_fact, kept_entries
SELECT *, EXISTS (
    FROM kept_entries e
    WHERE loadedat >= TIMESTAMP '2020-12-01' AND e.transactionid = r.transactionid
) AS refreshed
FROM revenue_fact r
