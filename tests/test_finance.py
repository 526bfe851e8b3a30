"""Tests for the finance jobs, checked against hand-calculated results."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import (
    NOON,
    MERCHANT_ID,
    entry,
    later,
    payment,
    rate,
    settlement,
    transfer,
)
from tillbook.finance.adjustments import manual_adjustments
from tillbook.finance.balances import merchant_running_balance, settlement_allocation
from tillbook.finance.exchange import (
    constant_currency_revenue,
    corridor_margins,
    fx_position_revaluation,
    ledger_at_latest_rate,
)
from tillbook.finance.reconciliation import onchain_amount_reconciliation
from tillbook.finance.refunds import refund_matching
from tillbook.finance.sampling import ledger_audit_sample
from tillbook.finance.trial_balance import export_trial_balance

JUNE = date(2020, 6, 1)


def test_outflows_are_allocated_to_receipts_fifo(spark, source_dir):
    input_dir = source_dir(
        payments=[
            payment("r1", targetamount="30"),
            payment("r2", targetamount="40", createdat=later(days=5)),
        ],
        settlements=[
            settlement("s1", amount="50", createdat=later(days=2)),
            settlement("s2", amount="20", createdat=later(days=6)),
            settlement("s3", amount="0.00000001", createdat=later(days=7)),
        ],
    )
    allocations = settlement_allocation(spark, input_dir)
    assert_rows(
        allocations.select("receipt_id", "outflow_id", "amount", "held_days"),
        [
            ("r1", "s1", 30, 2),
            ("r2", "s1", 20, -3),
            ("r2", "s2", 20, 1),
            (None, "s3", Decimal("1e-8"), None),
        ],
    )


def test_refunds_with_same_timestamp_share_running_total(spark, source_dir):
    ledger = [
        entry("fee a", amount="4"),
        entry("fee b", amount="6"),
        entry("fee b", amount="6"),
        entry("too late", createdat=later(seconds=1)),
        entry("refund a", "FEE_REFUND", "7"),
        entry("refund b", "fee_refund", "5"),
        entry("uncharged", "NETWORK_FEE_REFUND", "1"),
    ]
    matched = refund_matching(spark, source_dir(ledger=ledger))
    assert_rows(
        matched.select("id", "charge_id", "charged", "refunded", "excess"),
        [
            ("refund a", "fee b", 10, 12, 2),
            ("refund b", "fee b", 10, 12, 2),
            ("uncharged", None, 0, 1, 1),
        ],
    )


def test_reconciliation_detects_one_unit_shortfall_in_36_digit_amount(
    spark, source_dir
):
    whole = "123456789012345678"
    fraction = "123456789012345679"
    input_dir = source_dir(
        payments=[payment(paidamount=f"{whole}.{fraction}")],
        chain_transactions=[
            transfer(amount=str(int(whole + fraction) - 1), decimals=18)
        ],
    )
    result = onchain_amount_reconciliation(spark, input_dir)
    assert_rows(result.select("difference", "verdict"), [(Decimal("-1e-18"), "short")])


def test_audit_sample_rounds_pence_from_exact_product(spark, source_dir):
    amounts = {"a": "2.01", "b": "2.009999999999999999", "c": "0", "d": "-5"}
    input_dir = source_dir(
        ledger=[entry(id, amount=amount) for id, amount in amounts.items()],
        fx_rates=[rate("USD", "0.5", "0.5")],
    )
    sample = ledger_audit_sample(
        spark, input_dir, interval_pence=100, first_point_pence=1
    )
    assert_rows(
        sample.drop("transactionid"),
        [("a", 101, 101, 2), ("b", 100, 201, 1), ("d", 250, 451, 2)],
    )


def test_trial_balance_rerun_overwrites_monthly_partitions(spark, source_dir, target):
    august = entry(
        "e2", amount="4", debitcredit="debit", createdat=datetime(2020, 8, 31)
    )
    export_trial_balance(spark, source_dir(ledger=[entry(amount="99"), august]), target)
    export_trial_balance(spark, source_dir(ledger=[entry(), august]), target)

    exported = [
        (path.parent.name, row["month"], row["opening"], row["closing"])
        for path in sorted(Path(target).glob("trial_balance/*/*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert exported == [
        ("period=2020-06", "2020-06-01", "0.00000000", "10.00000000"),
        ("period=2020-08", "2020-08-01", "10.00000000", "6.00000000"),
    ]


def test_large_onchain_sums_are_exact_or_null_on_overflow_and_still_classified(
    spark, source_dir
):
    nines = "9" * 18
    counts = {"eleven": 11, "just over": 101, "far over": 150}
    transfers = [
        transfer(f"{id} {index}", paymentid=id, amount=f"{nines}5", decimals=1)
        for id, count in counts.items()
        for index in range(count)
    ]
    payments = [payment(id, paidamount=f"{nines}.75") for id in counts]
    result = onchain_amount_reconciliation(
        spark, source_dir(payments=payments, chain_transactions=transfers)
    )
    assert_rows(
        result.select("paymentid", "onchain", "difference", "verdict"),
        [
            (
                "eleven",
                Decimal("10999999999999999994.5"),
                Decimal("9999999999999999994.75"),
                "over",
            ),
            ("just over", None, Decimal("99999999999999999949.75"), "over"),
            ("far over", None, None, "over"),
        ],
    )


def test_audit_sample_includes_large_amounts_at_small_rates(spark, source_dir):
    amounts = {"a": "9e17", "b": "1e18", "c": "-1234567890123456789012.5"}
    ledger = [entry(id, amount=amount) for id, amount in amounts.items()]
    ledger.append(entry("unpriced", amount="1e40", currency="?"))
    input_dir = source_dir(ledger=ledger, fx_rates=[rate("USD", "1e-10", "1")])
    expected = [("a", 9 * 10**9), ("b", 10**10), ("c", 12_345_678_901_235)]
    assert_rows(ledger_audit_sample(spark, input_dir).select("id", "pence"), expected)


@pytest.mark.parametrize("job", [ledger_audit_sample, export_trial_balance])
def test_amount_overflow_fails_job(spark, source_dir, job):
    with pytest.raises(Exception, match="the amount 1e30 does not fit"):
        job(spark, source_dir(ledger=[entry(amount="1e30")])).collect()


def test_running_balance_breaks_timestamp_ties_by_kind_and_rounds_half_up(
    spark, source_dir
):
    payments = [
        payment("a", targetamount="90.000000005"),
        payment("z", type="PAYOUT", sourcecurrency="EUR"),
        payment("unpaid", status="expired"),
        payment("unreadable", targetamount="12,50"),
    ]
    result = merchant_running_balance(
        spark, source_dir(payments=payments, settlements=[settlement()])
    )
    balances = {
        "payout": "-100",
        "receipt": "-9.99999999",
        "settlement": "-59.99999999",
    }
    assert_rows(
        result.select("kind", "balance"), [(k, Decimal(v)) for k, v in balances.items()]
    )


def test_adjustments_resolve_merchant_and_target_from_remarks(spark, source_dir):
    remarks = {
        "own": f"ops#{MERCHANT_ID}#refund#note#p1#more",
        "foreign": "ops#other#refund##p1",
        "settled": "####t-s1",
        "chained": "####own",
        "lost": "#### p1",
        "short": "#",
        "plain": "no mark",
    }
    ledger = [entry(id, transactionid=id, remarks=text) for id, text in remarks.items()]
    ledger[1]["paymentmethod"] = "CARD"
    result = manual_adjustments(
        spark, source_dir(ledger=ledger + ledger[:1], settlements=[settlement()])
    )
    assert_rows(
        result.select("id", "merchantname", "target", "merchant_agrees", "in_scope"),
        [
            ("own", "Shop", "payment", True, True),
            ("foreign", None, "payment", False, False),
            ("settled", None, "settlement", None, True),
            ("chained", None, "ledger", None, True),
            ("lost", None, "unknown", None, True),
            ("short", None, "none", None, True),
        ],
    )


def test_uses_latest_valid_rate_as_of_entry_date(spark, source_dir):
    rates = [
        rate("USD", "0.5", "1"),
        rate("USD", "9", None, date(2020, 6, 2)),
        rate("USD", "2", "1", date(2020, 6, 4)),
    ]
    ledger = [entry(str(days), createdat=later(days=days)) for days in (-1, 0, 2, 400)]
    result = ledger_at_latest_rate(spark, source_dir(ledger=ledger, fx_rates=rates))
    assert_rows(
        result.select("id", "rate_age_days", "amount_gbp"),
        [("-1", None, None), ("0", 0, 5.0), ("2", 2, 5.0), ("400", 397, 20.0)],
    )


def test_constant_currency_revenue_uses_previous_month_mean_rate(spark, source_dir):
    may_rates = [
        rate("USD", value, raw, date(2020, 5, day))
        for day, value, raw in [(1, "0.4", "1"), (2, "9", None), (31, "0.6", "1")]
    ]
    rates = [
        *may_rates,
        rate("USD", "0.8", "1"),
        rate("EUR", "0.9", "1"),
        rate("GBP", "1", "1"),
    ]
    ledger = [entry(code, currency=code) for code in ("USD", "EUR", "GBP")]
    ledger += [entry("refund", "FEE_REFUND", "4"), entry("cost", "NETWORK_INTERNAL")]
    assert_rows(
        constant_currency_revenue(spark, source_dir(ledger=ledger, fx_rates=rates)),
        [
            ("USD", JUNE, 6.0, 4.8, 0.5, 3.0, 1.8),
            ("EUR", JUNE, 10.0, 9.0, None, None, None),
        ],
    )


def test_corridor_margins_convert_source_and_target_at_their_own_rates(
    spark, source_dir
):
    excluded = [
        {"status": "expired"},
        {"targetcurrency": "USD"},
        {"targetcurrency": "BTC"},
    ]
    payments = [
        payment(),
        *(payment(f"x{n}", **overrides) for n, overrides in enumerate(excluded)),
    ]
    result = corridor_margins(spark, source_dir(payments=payments))
    assert_rows(result, [("USD", "EUR", JUNE, 1, 80.0, 81.0, -1.0, -0.0125, 67.5)])


def test_previous_day_fx_position_is_revalued_across_inactive_days(spark, source_dir):
    bought = entry("bought", "FX", "100")
    sold = entry("sold", "fx", "30", debitcredit="debit", createdat=later(days=2))
    rates = [rate("USD", "0.5", "1"), rate("USD", "0.75", "1", date(2020, 6, 3))]
    result = fx_position_revaluation(
        spark, source_dir(ledger=[bought, bought, sold], fx_rates=rates)
    )
    assert_rows(
        result.drop("currency"),
        [
            (NOON.date(), 100, 100, 0.5, 50.0, None),
            (date(2020, 6, 2), 0, 100, 0.5, 50.0, 0.0),
            (date(2020, 6, 3), -30, 70, 0.75, 52.5, 25.0),
        ],
    )
