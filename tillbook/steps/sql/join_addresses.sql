SELECT _id, addressid, externalid, type
FROM chain_transactions LEFT JOIN addresses ON id = addressid
