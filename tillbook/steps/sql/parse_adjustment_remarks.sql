-- uses: judged_ledger
SELECT id, fields[2] AS named_merchantid, fields[3] AS subtype, fields[5] AS paymentid
FROM judged_ledger
