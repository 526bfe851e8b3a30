-- uses: kept_entries
SELECT transactionid, min(createdat) AS ledger_createdat FROM kept_entries GROUP BY ALL
