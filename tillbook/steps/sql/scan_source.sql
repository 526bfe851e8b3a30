FROM ledger
