-- uses: detailed_ledger
SELECT * EXCLUDE (gross_sign, gross_gbp, cost_gbp) FROM detailed_ledger
