-- uses: collate_movements, transaction_rollup
SELECT * EXCLUDE (paymentid) FROM collate_movements LEFT JOIN transaction_rollup ON paymentid = id
