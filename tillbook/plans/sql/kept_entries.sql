-- The valued ledger rows that are in scope.
-- uses: valued_ledger
SELECT * FROM valued_ledger WHERE verdict = 'kept'
