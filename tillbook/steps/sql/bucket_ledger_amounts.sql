-- uses: ledger_entries
SELECT id, entry_type, COLUMNS('._amount_gbp$')
FROM (SELECT * EXCLUDE (fx_amount_gbp) FROM ledger_entries)
