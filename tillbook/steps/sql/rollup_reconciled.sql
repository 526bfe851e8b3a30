-- uses: reconcile_ledger
SELECT COLUMNS('^(paymentid|createdat|merchantid|accountid|transaction_type|sub_type|status)$'),
    COLUMNS('^(deposit_|exit_|txhash|wallet_address|client|vendor|legal_entity)'),
    transactionid, named_paymentid, subtype, merchantname, ledger_createdat,
    COLUMNS('^(fee|network|topup|transfer|fx)_|_local$|_entries$') * coalesce(copies, 1),
    credit_currency, debit_currency, pl_type
FROM reconcile_ledger
