-- uses: ledger_entries
SELECT id, entry_type, currency, gross_revenue_local, cost_local FROM ledger_entries
