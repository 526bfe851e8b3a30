-- uses: ledger_entries
SELECT transactionid, sum(COLUMNS('._amount_gbp$|_local$')) FROM ledger_entries GROUP BY ALL
