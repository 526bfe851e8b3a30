-- uses: rollup_reconciled
SELECT paymentid, transactionid,
    (fee_amount_gbp - fee_refund_amount_gbp)
        + (topup_external_amount_gbp - transfer_external_amount_gbp)
        + (network_fee_amount_gbp + network_fee_coverage_amount_gbp - network_fee_refund_amount_gbp)
        AS gross_revenue_in_gbp,
    network_internal_amount_gbp AS cost_in_gbp,
    gross_revenue_in_gbp - cost_in_gbp AS net_revenue_in_gbp
FROM rollup_reconciled
