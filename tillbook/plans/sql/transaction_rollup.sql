-- uses: payment_transfers
SELECT paymentid, topup_mark, count(txhash) AS txhash_count,
    string_agg(txhash, ', ' ORDER BY txhash) AS txhash,
    string_agg(wallet, ', ' ORDER BY wallet) AS wallet_address
FROM payment_transfers
GROUP BY ALL
