-- uses: payment_fact_corrected, valued_ledger
WITH resolved AS (
    SELECT * REPLACE (
        coalesce(merchantid, nullif(fields[2], '')) AS merchantid,
        coalesce(nullif(fields[5], ''), transactionid) AS transactionid
    )
    FROM valued_ledger
), booked AS (
    SELECT transactionid, min(createdat) AS createdat, min(merchantid) AS merchantid,
        count(*) AS entries, sum(gross_gbp) AS gross, sum(cost_gbp) AS cost
    FROM resolved
    WHERE NOT (starts_with(merchantid, 'xx') OR not_crypto OR bad_id OR before_cutover)
        AND (paymentmethod IS NOT NULL OR lower(fields[3]) = 'refund')
    GROUP BY transactionid
), moved AS (
    SELECT *, count(*) OVER same AS movements, sum(volume_gbp) OVER same AS whole_volume
    FROM payment_fact_corrected
    WHERE paymentid IS NOT NULL
    WINDOW same AS (PARTITION BY paymentid)
    QUALIFY row_number() OVER (same ORDER BY createdat, transaction_type, merchantid) = 1
)
SELECT coalesce(paymentid, transactionid) AS transactionid,
    if(paymentid IS NULL, b.createdat, m.createdat) AS datetime, transaction_type,
    if(paymentid IS NULL, b.merchantid, m.merchantid) AS merchantid, client, legal_entity, vendor,
    coalesce(movements, 0) AS movements, coalesce(entries, 0) AS entries,
    coalesce(whole_volume, 0) AS volume_gbp, coalesce(gross, 0) AS gross_gbp,
    coalesce(cost, 0) AS cost_gbp, gross_gbp - cost_gbp AS net_gbp
FROM moved m FULL JOIN booked b ON paymentid = transactionid
