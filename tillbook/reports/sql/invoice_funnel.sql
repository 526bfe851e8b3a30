SELECT merchantid, CAST(date_trunc('month', createdat) AS DATE) AS month, count(*) AS invoices,
    count(*) FILTER (id IN (SELECT paymentid FROM chain_transactions)) AS seen,
    count(*) FILTER (id IN (SELECT paymentid FROM chain_transactions WHERE state = 'confirmed'))
        AS confirmed,
    count(*) FILTER (lower(status) IN ('paid', 'credit')) AS paid,
    count(*) FILTER (lower(status) = 'overpaid') AS overpaid,
    count(*) FILTER (lower(status) = 'underpaid') AS underpaid,
    count(*) FILTER (lower(status) = 'expired') AS expired,
    invoices - paid - overpaid - underpaid - expired AS other_status,
    (paid + overpaid) / invoices AS conversion
FROM payments
WHERE subtype = 'invoice'
GROUP BY merchantid, month
