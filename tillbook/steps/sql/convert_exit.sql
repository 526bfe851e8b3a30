-- uses: materialize_model
SELECT id, createdat, sourcecurrency, target_amount, exit_amount_gbp FROM materialize_model
