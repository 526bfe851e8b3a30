"""Business rules of the payment and revenue fact tables, checked against hand-calculated results.

Unless a test says otherwise there is one paid invoice of 100 USD for 90 EUR with a fee of 10 USD.
The USD to GBP rate is 0.80, with a raw quote of 0.75, and the EUR to GBP rate is 0.90.
"""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import assert_rows
from tests.support.tables import (
    NOON,
    DEFAULT_TABLES,
    MERCHANT_ID,
    make_destinations,
    entry,
    payment,
    rate,
    make_routes,
    settlement,
    transfer,
)
from tillbook import Models, Settings
from tillbook.operators.entry_types import BUCKETS

GROSS_REVENUE_COLUMN = "gross_revenue_in_gbp"
REFUND_OF_P1 = f"ops#{MERCHANT_ID}#refund#note#p1"


@pytest.fixture
def models(spark, source_dir):
    def build(settings: Settings = Settings(), **tables) -> Models:
        return Models.open(spark, source_dir(**tables), settings)

    return build


def test_payment_fact_for_default_payment(models):
    assert_rows(
        models().payment_fact,
        [
            (
                "p1",
                NOON,
                "payment",
                "invoice",
                "paid",
                100.0,
                "USD",
                80.0,
                80.0,
                100.0,
                "USD",
            )
            + (
                67.5,
                90.0,
                "EUR",
                MERCHANT_ID,
                "Shop",
                "Till UK",
                "acme",
                None,
                None,
                None,
                "account",
            )
        ],
    )


def test_exit_amount_can_use_target_currency_rate(models):
    fact = models(Settings(exit_rate="target")).payment_fact
    assert_rows(fact.select("exit_amount_gbp"), [(81.0,)])


def test_derives_payment_method_and_paid_amount(models):
    payments = [
        payment("legacy", subtype=None, createdat=datetime(2000, 1, 1, 23, 59)),
        payment("modern", subtype=None, createdat=datetime(2000, 1, 2)),
        payment("over", status="overpaid", overpaidamount="120", paidamount=None),
        payment("under", status="underpaid", underpaidamount="30", paidamount="70"),
        payment("unknown", status="underpaid", paidamount="n/a"),
        payment("direct", subtype="direct", status="expired"),
        payment("expired", status="expired"),
        payment("shouted", status="PAID"),
        payment("fiat", merchantid="PM-00FI1"),
    ]
    assert_rows(
        models(payments=payments).movements.select(
            "id", "payment_method", "paid_amount"
        ),
        [
            ("legacy", "direct", 100.0),
            ("modern", None, 0.0),
            ("over", "invoice", 120.0),
            ("under", "invoice", 70.0),
            ("unknown", "invoice", None),
            ("direct", "direct", 100.0),
            ("expired", "invoice", 0.0),
            ("shouted", "invoice", 0.0),
        ],
    )


def test_rollup_selects_wallet_by_version_and_keeps_duplicates(models):
    transfers = [
        transfer("x0", txhash="b"),
        transfer("x1", txhash="a", __v=1),
        transfer("x2", txhash="a", __v=2),
        transfer("x3", txhash=None),
        transfer("x4", state="pending"),
    ]
    wallets = [row for n in range(5) for row in make_destinations(f"x{n}", "w0", "w1")]
    rollup = models(
        chain_transactions=transfers, destinations=wallets
    ).transaction_rollup
    assert_rows(rollup, [("p1", None, 3, "a, a, b", "w0, w0, w1")])


def test_revenue_fact_aggregates_all_entry_types(models):
    credits = {"FEE": 10, "NETWORK_FEE": 5, "NETWORK_FEE_COVERAGE": 2}
    credits |= {"TOPUP_EXTERNAL": 20, "FX": 7}
    debits = {"FEE_REFUND": 1, "NETWORK_FEE_REFUND": 0.5, "TRANSFER_EXTERNAL": 4}
    debits |= {"NETWORK_INTERNAL": 3, "FX": 6}
    ledger = [
        entry(side + entry_type, entry_type, str(amount), debitcredit=side)
        for side, amounts in (("CREDIT", credits), ("DEBIT", debits))
        for entry_type, amount in amounts.items()
    ]
    metrics = models(ledger=ledger).revenue_fact.select(
        *(GROSS_REVENUE_COLUMN, "cost_in_gbp", "net_revenue_in_gbp", "fx_amount_gbp"),
        *("gross_revenue_local", "cost_local", "credit_entries", "debit_entries"),
    )
    assert_rows(metrics, [(25.2, 2.4, 22.8, 0.8, 12.5, 3.0, 5.0, 5.0)])


def test_revenue_fact_handles_debit_credit_mixed_currencies_and_missing_rates(models):
    ledger = [
        entry("a", transactionid="mixed"),
        entry("b", amount="5", currency="EUR", transactionid="mixed"),
        entry("c", "FX", debitcredit="credit", transactionid="lower case"),
        entry("d", debitcredit="DEBIT", transactionid="debit"),
        entry("e", currency="GBP", transactionid="no rate"),
        entry("f", currency="GBP", transactionid="hidden"),
        entry("g", "OTHER", transactionid="hidden"),
    ]
    columns = (
        "transactionid",
        GROSS_REVENUE_COLUMN,
        "fx_amount_gbp",
        "gross_revenue_local",
        "currency",
    )
    assert_rows(
        models(ledger=ledger).revenue_fact.select(*columns),
        [
            ("p1", None, None, None, None),
            ("mixed", 12.5, 0.0, 15.0, "USD"),
            ("lower case", 0.0, 8.0, 0.0, None),
            ("debit", 8.0, 0.0, 10.0, None),
            ("no rate", None, 0.0, 10.0, "GBP"),
            ("hidden", 0.0, 0.0, 10.0, "USD"),
        ],
    )


@pytest.mark.parametrize(
    ("grain", "expected"),
    [("mark", [("payment", 8.0), ("topup", 8.0)]), ("payment", [("topup", 8.0)])],
)
def test_partial_topup_double_counts_revenue_only_at_mark_grain(
    models, grain, expected
):
    fact = models(
        Settings(transaction_grain=grain),
        chain_transactions=[transfer("x1"), transfer("x2", addressid="wallet")],
        addresses=[{"id": "wallet", "externalid": "My TopUp"}],
    ).revenue_fact
    assert_rows(fact.select("transaction_type", GROSS_REVENUE_COLUMN), expected)


@pytest.mark.parametrize(
    ("grain", "expected"),
    [("route", [("a", 16.0), ("b", 8.0)]), ("merchant", [("a, b", 8.0)])],
)
def test_routes_fan_out_revenue_only_at_route_grain(models, grain, expected):
    routes = make_routes(MERCHANT_ID, "b", "a", "a")
    fact = models(Settings(route_grain=grain), merchant_routes=routes).revenue_fact
    assert_rows(fact.select("vendor", GROSS_REVENUE_COLUMN), expected)


def test_distinct_remarks_split_payment_into_multiple_rows(models):
    fact = models(
        ledger=[entry(), entry("e2", amount="5", remarks="hello")]
    ).revenue_fact
    assert_rows(
        fact.select(GROSS_REVENUE_COLUMN, "deposit_amount"),
        [(8.0, 100.0), (4.0, 100.0)],
    )


@pytest.mark.parametrize(
    ("linked", "adjustment"), [(False, ("a1", "refund")), (True, ("p1", "invoice"))]
)
def test_adjustment_keeps_own_transaction_id_unless_linked(models, linked, adjustment):
    refund = entry("e2", "FEE_REFUND", "5", transactionid="a1", remarks=REFUND_OF_P1)
    fact = models(
        Settings(link_adjustments=linked), ledger=[entry(), refund]
    ).revenue_fact
    assert_rows(
        fact.select(
            "transactionid",
            "sub_type",
            "transaction_type",
            "client",
            GROSS_REVENUE_COLUMN,
        ),
        [
            ("p1", "invoice", "payment", "Shop", 8.0),
            (*adjustment, "adjustment", "Shop", -4.0),
        ],
    )


def test_settlement_keeps_empty_sub_type(models):
    fact = models(
        payments=[],
        settlements=[settlement(transactionid="p1")],
        ledger=[entry(remarks=REFUND_OF_P1)],
    ).revenue_fact
    assert_rows(fact.select("transaction_type", "sub_type"), [("adjustment", "")])


def test_demo_client_payments_are_excluded_but_revenue_is_retained(models):
    demo = models(merchants=[{"id": MERCHANT_ID, "merchantname": "Demo Shop"}])
    assert demo.payment_fact.isEmpty()
    assert_rows(
        demo.revenue_fact.select(GROSS_REVENUE_COLUMN, "client", "accountid"),
        [(8.0, None, None)],
    )


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (Settings(), {"on time", "note", "refund"}),
        (Settings(denied_transaction_ids=()), {"on time", "note", "refund", "dummy"}),
        (Settings(manual_subtypes=("REFUND",)), {"on time", "refund"}),
        (
            Settings(merchant_filter="resolved"),
            {"on time", "note", "refund", "nameless"},
        ),
        (
            Settings(revenue_cutover=date(2019, 1, 1)),
            {"early", "on time", "note", "refund"},
        ),
    ],
)
def test_settings_control_ledger_entry_filters(models, settings, kept):
    ledger = [
        entry("no id", transactionid=None),
        entry("dummy", transactionid="ffffffff-ffff-ffff-ffff-ffffffffffff"),
        entry("early", "network_fee", createdat=datetime(2019, 12, 31, 23, 59, 59)),
        entry("on time", "NETWORK_FEE", createdat=datetime(2020, 1, 1)),
        entry("card", paymentmethod="CARD", remarks=REFUND_OF_P1),
        entry("bare", paymentmethod=None),
        entry("note", paymentmethod=None, remarks=""),
        entry("refund", paymentmethod=None, remarks=REFUND_OF_P1),
        entry("nameless", merchantid=None, remarks=REFUND_OF_P1),
        entry("test", merchantid="xx-1"),
    ]
    assert {row.id for row in models(settings, ledger=ledger).entries.collect()} == kept


def test_duplicate_rate_raises_only_when_used(models):
    unused_rates = [rate("USD", "1", "1", date(2020, 1, 1))] * 2
    assert (
        models(fx_rates=DEFAULT_TABLES["fx_rates"] + unused_rates)
        .payment_fact.first()
        .volume_gbp
        == 80
    )

    ambiguous = models(
        fx_rates=[*DEFAULT_TABLES["fx_rates"], rate("USD", "0.81", "0.76")]
    )
    for df in (ambiguous.payment_fact, ambiguous.entries):
        with pytest.raises(
            SparkRuntimeException, match="daily rate for USD 2020-06-01"
        ):
            df.collect()


def test_duplicate_merchant_raises_only_for_its_adjustments(models):
    duplicates = DEFAULT_TABLES["merchants"] * 2
    assert len(models(merchants=duplicates).detailed_entries.collect()) == 1
    with pytest.raises(
        SparkRuntimeException, match=f"merchant with the id {MERCHANT_ID}"
    ):
        models(
            merchants=duplicates, ledger=[entry(remarks=REFUND_OF_P1)]
        ).detailed_entries.collect()


def test_corrected_revenue_does_not_double_count(models):
    refund = entry("e2", "FEE_REFUND", "5", transactionid="a1", remarks=REFUND_OF_P1)
    revenue = models(
        merchant_routes=make_routes(MERCHANT_ID, "b", "a"),
        ledger=[entry(), {**refund, "merchantid": None, "paymentmethod": None}],
    ).transaction_revenue
    assert_rows(
        revenue,
        [
            (
                "p1",
                NOON,
                "payment",
                MERCHANT_ID,
                "Shop",
                "Till UK",
                "a, b",
                1,
                2,
                80.0,
                4.0,
                0.0,
                4.0,
            )
        ],
    )


def test_fact_totals_match_ledger_without_fan_out(spark, awkward_dir):
    full_models = Models.open(spark, awkward_dir, Settings().corrected())
    models = full_models.with_tables(
        settlements=full_models.sources.settlements.limit(0)
    )
    fact = models.revenue_fact
    entries = models.detailed_entries
    buckets = [name for name in BUCKETS if name in fact.columns]
    assert_rows(fact.groupBy().sum(*buckets), entries.groupBy().sum(*buckets))
    assert_rows(
        full_models.transaction_revenue.groupBy().sum("gross_gbp"),
        entries.groupBy().sum("gross_gbp"),
    )
