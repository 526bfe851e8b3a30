-- uses: materialize_model
SELECT id, createdat, sourcecurrency, paid_amount, volume_gbp FROM materialize_model
