-- uses: numeric_texts
WITH typed AS (
    SELECT *, coalesce(subtype, if(createdat < TIMESTAMP '2000-01-02', 'direct', NULL)) AS kind,
        (SELECT number FROM numeric_texts WHERE raw = sourceamount) AS asked,
        (SELECT number FROM numeric_texts WHERE raw = targetamount) AS delivered,
        (
            SELECT max(number) FROM numeric_texts
            WHERE raw IN (paidamount, if(status = 'overpaid', overpaidamount, underpaidamount))
        ) AS received
    FROM payments
)
SELECT id, createdat, type, if(kind IN ('direct', 'invoice'), kind, NULL) AS payment_method, status,
    CASE
        WHEN kind = 'direct' OR (kind = 'invoice' AND status IN ('paid', 'credit')) THEN asked
        WHEN status IN ('overpaid', 'underpaid') THEN received
        ELSE 0
    END AS paid_amount,
    asked AS source_amount, sourcecurrency, delivered AS target_amount, targetcurrency,
    merchantid, accountid
FROM typed
