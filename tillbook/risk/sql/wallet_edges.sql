-- Who has paid whom at least once.
SELECT DISTINCT payer, address AS payee
FROM (SELECT _id, unnest(sources) AS payer FROM chain_transactions WHERE state = 'confirmed')
JOIN destinations ON _sdc_source_key__id = _id
WHERE payer <> address
