-- uses: join_transaction_rollup
SELECT id, type, topup_mark, if(topup_mark IS NULL, lower(type), 'topup') AS transaction_type
FROM join_transaction_rollup
