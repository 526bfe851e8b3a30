-- uses: ledger_entries
SELECT id, entry_type, debitcredit, fx_amount_gbp FROM ledger_entries
