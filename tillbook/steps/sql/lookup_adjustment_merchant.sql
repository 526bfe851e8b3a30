SELECT l.id, merchantname
FROM ledger l LEFT JOIN merchants m ON m.id = string_split(remarks, '#')[2]
