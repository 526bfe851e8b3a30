-- uses: conform_payments
SELECT id, p.createdat, subtype, payment_method FROM payments p JOIN conform_payments USING (id)
