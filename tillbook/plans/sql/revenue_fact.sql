-- Pairs first and sums afterwards, which the job avoids.
-- uses: payment_fact, ledger_entries
WITH facts AS (
    SELECT f AS fact
    FROM (SELECT * EXCLUDE (volume, volume_currency, volume_gbp) FROM payment_fact) f
), summed AS (
    SELECT fact, transactionid, paymentid, subtype, merchantname,
        min(createdat) AS ledger_createdat,
        sum(COLUMNS('._amount_gbp$|_local$|_entries$')),
        max(COLUMNS('^(credit_currency|debit_currency|pl_type)$'))
    FROM facts FULL JOIN ledger_entries ON transactionid = fact.paymentid
    GROUP BY ALL
)
SELECT coalesce(transactionid, fact.paymentid) AS transactionid,
    coalesce(fact.createdat, ledger_createdat) AS datetime, ledger_createdat,
    (fee_amount_gbp + network_fee_amount_gbp + network_fee_coverage_amount_gbp
        + topup_external_amount_gbp)
        - (fee_refund_amount_gbp + network_fee_refund_amount_gbp + transfer_external_amount_gbp)
        AS gross_revenue_in_gbp,
    network_internal_amount_gbp AS cost_in_gbp,
    gross_revenue_in_gbp - cost_in_gbp AS net_revenue_in_gbp,
    fee_amount_gbp, network_fee_amount_gbp, network_fee_coverage_amount_gbp,
    network_internal_amount_gbp, fee_refund_amount_gbp, network_fee_refund_amount_gbp,
    fx_amount_gbp, gross_revenue_local, cost_local, credit_currency AS currency, debit_currency,
    CAST(credit_entries AS DOUBLE) AS credit_entries,
    CAST(debit_entries AS DOUBLE) AS debit_entries,
    fact.accountid, coalesce(pl_type, fact.transaction_type) AS transaction_type,
    coalesce(fact.sub_type, subtype) AS sub_type, fact.status,
    fact.deposit_amount_gbp, fact.deposit_amount, fact.deposit_currency,
    fact.exit_amount_gbp, fact.exit_amount, fact.exit_currency,
    fact.txhash_count, fact.txhash, fact.wallet_address,
    coalesce(fact.client, merchantname) AS client, fact.vendor, fact.legal_entity
FROM summed
