-- uses: ledger_entries
SELECT transactionid, CAST(sum(COLUMNS('_entries$')) AS DOUBLE) FROM ledger_entries GROUP BY ALL
