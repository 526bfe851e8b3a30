-- uses: detailed_ledger
WITH signed AS (
    SELECT *, MAP {'CREDIT': 1, 'DEBIT': -1} AS sides, sides[upper(debitcredit)] AS side,
        CASE entry_type
            WHEN 'FX' THEN sides[debitcredit] WHEN 'TOPUP_EXTERNAL' THEN NULL ELSE gross_sign
        END AS local_sign
    FROM detailed_ledger
)
SELECT * EXCLUDE (sides, side, local_sign, gross_sign, gross_gbp, cost_gbp),
    if(entry_type = 'FEE', amount_gbp, 0) AS fee_amount_gbp,
    if(entry_type = 'NETWORK_FEE', amount_gbp, 0) AS network_fee_amount_gbp,
    if(entry_type = 'NETWORK_FEE_COVERAGE', amount_gbp, 0) AS network_fee_coverage_amount_gbp,
    if(entry_type = 'TOPUP_EXTERNAL', amount_gbp, 0) AS topup_external_amount_gbp,
    if(entry_type = 'FEE_REFUND', amount_gbp, 0) AS fee_refund_amount_gbp,
    if(entry_type = 'NETWORK_FEE_REFUND', amount_gbp, 0) AS network_fee_refund_amount_gbp,
    if(entry_type = 'TRANSFER_EXTERNAL', amount_gbp, 0) AS transfer_external_amount_gbp,
    cost_gbp AS network_internal_amount_gbp,
    if(entry_type = 'FX' AND side IS NOT NULL, side * amount_gbp, 0) AS fx_amount_gbp,
    gross_gbp, cost_gbp,
    if(local_sign IS NULL, 0, local_sign * amount) AS gross_revenue_local,
    if(entry_type = 'NETWORK_INTERNAL', amount, 0) AS cost_local,
    if(side = 1, 1, 0) AS credit_entries, if(side = -1, 1, 0) AS debit_entries
FROM signed
