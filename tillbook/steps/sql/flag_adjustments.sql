SELECT id, remarks, if(contains(remarks, '#'), 'adjustment', NULL) AS pl_type FROM ledger
