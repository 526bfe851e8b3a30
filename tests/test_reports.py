"""Test the management reports against hand-calculated results. USD/GBP is fixed at 0.80."""

from datetime import date, datetime, timedelta

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import (
    NOON,
    MERCHANT_ID,
    entry,
    later,
    payment,
    rate,
    transfer,
)
from tillbook.reports.clients import monthly_client_revenue, revenue_cube, top_clients
from tillbook.reports.growth import (
    merchant_cohorts,
    revenue_bridge,
    revenue_restatements,
)
from tillbook.reports.networks import (
    confirmation_latency,
    network_fee_margin,
    pending_backlog,
)
from tillbook.reports.volume import invoice_funnel, rolling_volume

JUNE, JULY, AUGUST, SEPTEMBER = (date(2020, month, 1) for month in range(6, 10))
RATES = [rate("USD", "0.80", "0.80", JUNE + timedelta(days)) for days in range(250)]


@pytest.fixture
def tables(source_dir):
    return lambda **rows: source_dir(fx_rates=RATES, **rows)


def make_sales(*cases):
    """Build a payment of 100 and its ledger fee entry for each (merchant, days after NOON, fee)."""
    payments, ledger = [], []
    for i, (merchant, days, fee) in enumerate(cases):
        common_fields = {
            "merchantid": merchant,
            "createdat": None if days is None else later(days=days),
        }
        payments.append(payment(f"p{i}", **common_fields))
        ledger.append(
            entry(f"e{i}", amount=str(fee), transactionid=f"p{i}", **common_fields)
        )
    return {"payments": payments, "ledger": ledger}


def test_year_to_date_revenue_resets_in_january(spark, tables):
    rows = make_sales(
        (MERCHANT_ID, 0, 10),
        (MERCHANT_ID, 29, 5),
        (MERCHANT_ID, 30, 5),
        (MERCHANT_ID, 214, 1),
        (MERCHANT_ID, None, 9),
    )
    rows["ledger"].append(
        entry("no payment", transactionid="own", merchantid="PM-00CR9")
    )
    assert_rows(
        monthly_client_revenue(spark, tables(**rows)),
        [
            ("Shop", JUNE, 2, 160.0, 12.0, 0.0, 12.0, 0.075, 12.0),
            ("Shop", JULY, 1, 80.0, 4.0, 0.0, 4.0, 0.05, 16.0),
            ("Shop", date(2021, 1, 1), 1, 80.0, 0.8, 0.0, 0.8, 0.01, 0.8),
            (None, JUNE, 1, 0.0, 8.0, 0.0, 8.0, None, 8.0),
        ],
    )


def test_cube_totals_match_at_every_grouping_level(spark, tables):
    cube_df = revenue_cube(
        spark,
        tables(
            **make_sales(
                (MERCHANT_ID, 0, 10), (MERCHANT_ID, 30, 5), ("PM-00CR9", 0, 20)
            )
        ),
    )
    totals_df = cube_df.groupBy("rolled_up").sum(
        "transaction_count", "volume_gbp", "net_gbp"
    )
    assert_rows(totals_df, [(level, 3, 240.0, 28.0) for level in range(16)])
    assert_rows(
        cube_df.where("rolled_up IN (13, 15)").select(
            "rolled_up", "vendor", "merchants", "net_gbp"
        ),
        [(13, "acme", 1, 12.0), (13, None, 1, 16.0), (15, None, 2, 28.0)],
    )


def test_top_clients_rank_by_rounded_revenue_with_share_of_positive_total(
    spark, tables
):
    fees = {"b": 50.001, "a": 50, "c": 24.999, "loss": -10, "next to nothing": 0.006}
    merchants = [{"id": f"PM-00CR{name}", "merchantname": name} for name in fees]
    rows = make_sales(*[(f"PM-00CR{name}", 0, fee) for name, fee in fees.items()])
    quarter = date(2020, 4, 1)
    assert_rows(
        top_clients(spark, tables(merchants=merchants, **rows), places=2),
        [
            (None, quarter, 1, "a", 40.0, 0.4, 0.4),
            (None, quarter, 2, "b", 40.0008, 0.400008, 0.800008),
        ],
    )


@pytest.fixture
def comings_and_goings(tables):
    """In July one merchant expands, one contracts, one churns and one is new. August has no sales."""
    june = [("grows", 0, 10), ("shrinks", 0, 20), ("returns", 0, 5)]
    july = [("grows", 30, 15), ("shrinks", 30, 10), ("joins", 30, 30)]
    return tables(**make_sales(*june, *july, ("returns", 92, 50)))


def test_revenue_bridge_reconciles_opening_to_closing(spark, comings_and_goings):
    assert_rows(
        revenue_bridge(spark, comings_and_goings),
        [
            (JUNE, 0.0, 28.0, 0.0, 0.0, 0.0, 0.0, 28.0),
            (JULY, 28.0, 24.0, 0.0, 4.0, -8.0, -4.0, 44.0),
            (AUGUST, 44.0, 0.0, 0.0, 0.0, 0.0, -44.0, 0.0),
            (SEPTEMBER, 0.0, 0.0, 40.0, 0.0, 0.0, 0.0, 40.0),
        ],
    )


def test_cohorts_include_inactive_months(spark, comings_and_goings):
    assert_rows(
        merchant_cohorts(spark, comings_and_goings),
        [
            (JUNE, 0, 3, 3, 1.0, 28.0, 28 / 3),
            (JUNE, 1, 3, 2, 2 / 3, 20.0, 16.0),
            (JUNE, 2, 3, 0, 0.0, 0.0, 16.0),
            (JUNE, 3, 3, 1, 1 / 3, 40.0, 88 / 3),
            (JULY, 0, 1, 1, 1.0, 24.0, 24.0),
            (JULY, 1, 1, 0, 0.0, 0.0, 24.0),
            (JULY, 2, 1, 0, 0.0, 0.0, 24.0),
        ],
    )


def test_only_loads_after_month_end_are_restatements(spark, tables):
    ledger = [
        entry("early"),
        entry("last moment", loadedat=datetime(2020, 6, 30, 23, 59, 59)),
        entry("late", "NETWORK_INTERNAL", "5", loadedat=datetime(2020, 7, 1)),
    ]
    assert_rows(
        revenue_restatements(spark, tables(ledger=ledger)),
        [
            (JUNE, date(2020, 6, 30), 2, 16.0, 16.0, False),
            (JUNE, JULY, 1, -4.0, 12.0, True),
        ],
    )


def test_weekly_network_margin_attributes_each_entry_to_one_chain(spark, tables):
    ledger = [
        entry("fee", "NETWORK_FEE", "10"),
        entry("cover", "NETWORK_FEE_COVERAGE", "10"),
        entry("refund", "NETWORK_FEE_REFUND", "5"),
        entry("sunday", "NETWORK_INTERNAL", "10", createdat=later(days=6)),
        entry(
            "monday",
            "NETWORK_FEE",
            "5",
            createdat=later(days=7),
            transactionid="off chain",
        ),
        entry("other fee"),
    ]
    transfers = [
        transfer(),
        transfer("x2", maincurrency="BTC"),
        transfer("x3", maincurrency="A", state="failed"),
    ]
    assert_rows(
        network_fee_margin(spark, tables(ledger=ledger, chain_transactions=transfers)),
        [
            ("BTC", JUNE, 1, 12.0, 8.0, 4.0, 1.5),
            (None, date(2020, 6, 8), 1, 4.0, 0.0, 4.0, None),
        ],
    )


def test_latency_uses_first_mined_transfer_and_exact_percentiles(spark, tables):
    latencies = {"a": -5, "b": 0.5, "c": 3600, "d": 3601}
    transfers = [
        transfer(id, paymentid=id, minedtimestamp=later(seconds=s))
        for id, s in latencies.items()
    ]
    transfers += [
        transfer("second", paymentid="b", minedtimestamp=later(days=1)),
        transfer("unmined", paymentid="e"),
    ]
    input_dir = tables(
        payments=list(map(payment, "abcde")), chain_transactions=transfers
    )
    assert_rows(
        confirmation_latency(spark, input_dir),
        [("ETH", None, JUNE, 4, 1, 0.5, 3601.0, 3601.0)],
    )


def test_backlog_intervals_are_half_open_and_unbounded_while_pending(spark, tables):
    transfers = [
        transfer("pending", state="pending"),
        transfer("first", createdat=later(hours=1), updatedat=later(hours=2)),
        transfer("second", createdat=later(hours=2), updatedat=later(days=2)),
        transfer("no wait", createdat=later(hours=3), updatedat=later(hours=3)),
        transfer("next day", createdat=later(days=1), updatedat=later(days=3)),
    ]
    assert_rows(
        pending_backlog(spark, tables(chain_transactions=transfers)),
        [
            ("ETH", JUNE, 3, 2, later(hours=1)),
            ("ETH", date(2020, 6, 2), 1, 3, later(days=1)),
        ],
    )


def test_rolling_windows_count_calendar_days(spark, tables):
    payments = [
        payment(f"p{days}", createdat=later(days=days)) for days in (0, 6, 7, 30, 60)
    ]
    result_df = rolling_volume(
        spark, tables(payments=[*payments, payment("odd", sourcecurrency="?")])
    )
    expected = {
        0: (2, 1, 80.0, 80.0, 80.0, 0.0),
        6: (1, 0, 80.0, 160.0, 160.0, 0.0),
        7: (1, 0, 80.0, 160.0, 240.0, 0.0),
        30: (1, 0, 80.0, 80.0, 240.0, 80.0),
        60: (1, 0, 80.0, 80.0, 80.0, 240.0),
    }
    assert_rows(
        result_df,
        [
            (MERCHANT_ID, NOON.date() + timedelta(days), *row)
            for days, row in expected.items()
        ],
    )


def test_invoice_is_counted_once_per_funnel_stage(spark, tables):
    statuses = {
        "p1": "PAID",
        "p2": "credit",
        "p3": "overpaid",
        "p4": "expired",
        "p5": None,
    }
    payments = [payment(id, status=status) for id, status in statuses.items()]
    transfers = [
        transfer("x1"),
        transfer("x2"),
        transfer("x3", paymentid="p4", state="pending"),
    ]
    input_dir = tables(
        payments=[*payments, payment("p6", subtype="direct")],
        chain_transactions=transfers,
    )
    assert_rows(
        invoice_funnel(spark, input_dir),
        [(MERCHANT_ID, JUNE, 5, 2, 1, 2, 1, 0, 1, 1, 0.6)],
    )
