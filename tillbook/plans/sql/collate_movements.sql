-- uses: conform_settlements, conform_payments
SELECT * FROM (FROM conform_settlements UNION ALL FROM conform_payments)
WHERE starts_with(merchantid, 'PM-00CR')
