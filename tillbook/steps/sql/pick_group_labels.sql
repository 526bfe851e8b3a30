-- uses: ledger_entries
SELECT transactionid, max(COLUMNS('_currency$|^pl_type$')) FROM ledger_entries GROUP BY ALL
