-- uses: judged_ledger
SELECT id, transactionid, createdat, verdict FROM judged_ledger
