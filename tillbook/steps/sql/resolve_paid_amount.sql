-- uses: conform_payments
SELECT id, payment_method, status, paid_amount FROM conform_payments
