"""Tests for the audits, using hand-written rows with known data quality issues."""

from datetime import date

from tests.support.compare import assert_rows
from tests.support.tables import (
    NOON,
    DEFAULT_TABLES,
    MERCHANT_ID,
    make_destinations,
    entry,
    later,
    payment,
    rate,
    make_routes,
    settlement,
    transfer,
)
from tillbook.audits.duplicates import (
    duplicate_ledger_postings,
    reused_transaction_hashes,
)
from tillbook.audits.freshness import source_load_lag
from tillbook.audits.keys import (
    audit_foreign_keys,
    audit_join_fanout,
    audit_unique_keys,
)
from tillbook.audits.lookups import audit_rate_coverage, audit_wallet_lookup
from tillbook.audits.revenue import (
    correction_impact,
    revenue_double_counting,
    stray_revenue,
)

JUNE = date(2020, 6, 1)


def sheet_row(name, source="prd-merchants"):
    return {
        "manual_name": name,
        "registered_company_name": "Shop Ltd",
        "sourcename": source,
    }


def test_unique_key_audit_reports_duplicate_and_null_keys(spark, source_dir):
    source_path = source_dir(
        ledger=[entry(), entry(), entry("E1")],
        settlements=[
            settlement(f"s{index}", transactionid=id)
            for index, id in enumerate(["", "", None])
        ],
        merchant_routes=make_routes(MERCHANT_ID, "acme", "acme", None, None, "other"),
        client_names=[sheet_row("Shop"), sheet_row("Shop", "crm")],
        fx_rates=[rate("USD", "1", "1"), rate("USD", "2", None)],
    )
    assert_rows(
        audit_unique_keys(spark, source_path),
        [
            ("ledger.id", "e1", "repeated", 2),
            ("settlements.transactionid", "", "repeated", 2),
            ("settlements.transactionid", None, "null_key", 1),
            ("merchant_routes", f"{MERCHANT_ID}|acme", "repeated", 2),
            ("merchant_routes", None, "null_key", 2),
            ("fx_rates", "2020-06-01|GBP|USD", "repeated", 2),
        ],
    )


def test_foreign_key_audit_accepts_payment_or_settlement_references(spark, source_dir):
    transaction_ids = ["p1", "t-s1", "s1", "s1", None]
    source_path = source_dir(
        settlements=[settlement(merchantid=MERCHANT_ID.lower())],
        ledger=[entry(transactionid=id) for id in transaction_ids],
        chain_transactions=[transfer(addressid="gone")],
        destinations=make_destinations("x1", "a") + make_destinations("x9", "a", "b"),
        client_names=[sheet_row("Shop", "crm")],
    )
    assert_rows(
        audit_foreign_keys(spark, source_path),
        [
            ("settlements.merchantid", MERCHANT_ID.lower(), 1),
            ("ledger.transactionid", "s1", 2),
            ("chain_transactions.addressid", "gone", 1),
            ("destinations._sdc_source_key__id", "x9", 2),
            ("merchants.merchantname", "Shop", 1),
        ],
    )


def test_reports_join_fanout_and_double_counted_revenue(spark, source_dir):
    source_path = source_dir(
        payments=[payment(), payment("p2"), payment("p3", merchantid="PM-00CR9")],
        ledger=[
            entry(),
            entry("cost", "NETWORK_INTERNAL", "5"),
            entry("e3", transactionid="p3"),
        ],
        merchant_routes=make_routes(MERCHANT_ID, "a", "a", "b")
        + make_routes("PM-00CR9", "a", "b"),
        chain_transactions=[
            transfer(),
            transfer("x2"),
            transfer("x3", addressid="top"),
        ],
        addresses=[{"id": "top", "type": "TopUp"}],
    )
    assert_rows(
        audit_join_fanout(spark, source_path),
        [("routes", MERCHANT_ID, 3, 2, 4), ("transactions", "p1", 2, 1, 1)],
    )
    assert_rows(
        revenue_double_counting(spark, source_path),
        [("p1", 6, 2, 2, 8.0, 4.0, 40.0, 20.0)],
    )


def test_corrections_fix_route_fanout_and_exit_rate(spark, source_dir):
    assert_rows(
        correction_impact(
            spark, source_dir(merchant_routes=make_routes(MERCHANT_ID, "a", "b"))
        ),
        [
            (JUNE, "volume", 160.0, 80.0, 80.0),
            (JUNE, "exit", 135.0, 81.0, 54.0),
            (JUNE, "gross", 16.0, 8.0, 8.0),
            (JUNE, "cost", 0.0, 0.0, 0.0),
        ],
    )


def test_rate_coverage_audit_reports_each_missing_rate_reason(spark, source_dir):
    source_path = source_dir(
        payments=[
            payment(code, sourcecurrency=code) for code in ("USD", "EUR", "BTC", "GBP")
        ],
        ledger=[entry(currency="EUR")] * 2
        + [
            entry("e2", createdat=None),
            entry("e3", currency="JPY", paymentmethod="CARD"),
        ],
        fx_rates=[
            rate("USD", "1", "1"),
            rate("EUR", None, None),
            rate("BTC", None, "1"),
        ],
    )
    assert_rows(
        audit_rate_coverage(spark, source_path),
        [
            ("EUR", JUNE, "provisional", 1, 2),
            ("BTC", JUNE, "no_rate", 1, 0),
            ("GBP", JUNE, "no_row", 1, 0),
            ("USD", None, "no_key", 0, 1),
        ],
    )


def test_wallet_lookup_audit_reports_each_failure_reason(spark, source_dir):
    wallets = {
        "none": [],
        "short": ["a"],
        "null": ["a", None],
        "other": ["a", "A"],
        "same": ["a", "a"],
    }
    source_path = source_dir(
        chain_transactions=[transfer(id, __v=1) for id in wallets],
        destinations=[
            row
            for id, addrs in wallets.items()
            for row in make_destinations(id, *addrs)
        ],
    )
    assert_rows(
        audit_wallet_lookup(spark, source_path).drop("paymentid", "__v"),
        [
            ("none", 0, None, None, "no_destinations"),
            ("short", 1, None, "a", "no_position"),
            ("null", 2, None, "a", "null_address"),
            ("other", 2, "A", "a", "other_wallet"),
        ],
    )


def test_groups_duplicate_postings_with_gaps_up_to_one_minute(spark, source_dir):
    offsets = {"a": 0, "b": 0, "c": 60, "d": 120, "e": 180.000001, "f": 181}
    ledger = [
        entry(id, createdat=later(seconds=s), currency=None)
        for id, s in offsets.items()
    ]
    ledger += [ledger[0], entry("other text", amount="10.0", currency=None)]
    duplicates_df = duplicate_ledger_postings(spark, source_dir(ledger=ledger))
    assert_rows(
        duplicates_df.select("id", "original_id", "repeat_no"),
        [("b", "a", 1), ("c", "a", 2), ("d", "a", 3), ("f", "e", 1)],
    )


def test_hash_reuse_is_case_insensitive_and_scoped_to_chain(spark, source_dir):
    transfers = [
        transfer("x1", txhash="ab", maincurrency=None, paymentid="p2"),
        transfer(
            "x2",
            txhash="AB",
            maincurrency=None,
            createdat=later(days=1),
            merchantid=None,
        ),
        transfer("x3", txhash="Ab", maincurrency=None, createdat=None),
        transfer("other chain", txhash="ab"),
        transfer("payout", txhash="ab", direction="outgoing"),
    ]
    reused_df = reused_transaction_hashes(
        spark, source_dir(chain_transactions=transfers)
    )
    assert_rows(reused_df, [(None, "ab", 3, ["p1", "p2"], 1, NOON, later(days=1))])


def test_row_is_late_when_load_lag_exceeds_one_day(spark, source_dir):
    ledger = [
        entry(f"e{lag}", createdat=later(seconds=-lag))
        for lag in (-5, 10, 86_400, 86_401)
    ]
    source_path = source_dir(
        payments=[payment(createdat=None)],
        ledger=ledger,
        chain_transactions=[transfer(createdat=later(days=-9))],
    )
    assert_rows(
        source_load_lag(spark, source_path),
        [
            ("payments", JUNE, 1, 1, 0, None, None, None),
            ("ledger", JUNE, 4, 0, 1, 43_205.0, 86_401.0, later(seconds=5)),
            ("chain_transactions", JUNE, 1, 0, 0, 0.0, 0.0, NOON),
        ],
    )


def test_stray_revenue_is_counted_once_under_first_matching_reason(spark, source_dir):
    demo_id = "PM-00CR2"
    ledger = [entry(id, merchantid=id) for id in (MERCHANT_ID, demo_id, "PM-00FI1")]
    source_path = source_dir(
        ledger=[*ledger, entry("sound", transactionid="p2")],
        merchants=[
            *DEFAULT_TABLES["merchants"],
            {"id": demo_id, "merchantname": "Pandemonium"},
        ],
        merchant_routes=make_routes(demo_id, "a", "b"),
        chain_transactions=[transfer(istestnet=True), transfer("x2", issandbox=True)],
    )
    reasons = {
        "test_chain": MERCHANT_ID,
        "demo_client": demo_id,
        "other_product": "PM-00FI1",
    }
    assert_rows(
        stray_revenue(spark, source_path),
        [(*pair, JUNE, 1, 8.0, 0.0) for pair in reasons.items()],
    )
