-- uses: judged_ledger
FROM ledger WHERE id IN (SELECT id FROM judged_ledger WHERE NOT before_cutover)
