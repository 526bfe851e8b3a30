-- uses: join_destinations
SELECT paymentid, state, string_agg(txhash, ', ' ORDER BY txhash) AS txhash,
    string_agg(address, ', ' ORDER BY address) AS wallet_address
FROM join_destinations
WHERE paymentid IS NOT NULL
GROUP BY ALL
