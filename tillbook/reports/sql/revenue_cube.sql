-- uses: revenue_fact_corrected
SELECT CAST(grouping(month, legal_entity, vendor, transaction_type) AS INTEGER) AS rolled_up,
    month, legal_entity, vendor, transaction_type, count(*) AS transaction_count,
    count(DISTINCT merchantid) AS merchants, sum(COLUMNS('_gbp$'))
FROM (SELECT *, CAST(date_trunc('month', datetime) AS DATE) AS month FROM revenue_fact_corrected)
GROUP BY CUBE (month, legal_entity, vendor, transaction_type)
HAVING count(*) > 0
