-- uses: materialize_model
SELECT id, createdat, sourcecurrency, source_amount, deposit_amount_gbp FROM materialize_model
