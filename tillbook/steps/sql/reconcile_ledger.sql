-- uses: payment_fact, ledger_entries
FROM (
    SELECT paymentid, createdat, merchantid, accountid, transaction_type, sub_type, status,
        COLUMNS('^(deposit|exit)_'), txhash_count, txhash, wallet_address, client, vendor,
        legal_entity, count(*) AS copies
    FROM payment_fact
    GROUP BY ALL
) FULL JOIN (
    SELECT transactionid, paymentid AS named_paymentid, subtype, merchantname,
        min(createdat) AS ledger_createdat,
        CAST(sum(COLUMNS('._amount_gbp$|_local$|_entries$')) AS DOUBLE),
        max(COLUMNS('_currency$|^pl_type$'))
    FROM ledger_entries
    GROUP BY ALL
) ON transactionid = paymentid
