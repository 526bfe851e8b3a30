-- uses: valued_ledger
SELECT id, createdat, currency, amount, amount_gbp FROM valued_ledger
