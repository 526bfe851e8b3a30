SELECT paymentid, state, count(txhash) AS txhash_count FROM chain_transactions GROUP BY ALL
