"""Tests for building, resuming and refreshing the published fact tables."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows
from tests.support.tables import (
    NOON,
    MERCHANT_ID,
    arrow_table,
    entry,
    later,
    payment,
    settlement,
    transfer,
)
from tillbook import Models, PublishedTable, Settings
from tillbook.jobs import discover_jobs
from tillbook.plans.publish import (
    build_reporting_models,
    payment_fact,
    revenue_fact,
    revenue_fact_corrected,
)
from tillbook.plans.refresh import (
    refresh_payment_fact,
    refresh_reporting_models,
    refresh_revenue_fact,
)
from tillbook.reports.clients import monthly_client_revenue, revenue_cube, top_clients
from tillbook.sources.tables import SchemaMismatch

JUNE = date(2020, 6, 1)
NEW = datetime(2020, 12, 1)
TOTALS = [("payment_fact", JUNE, 1, 1, 80.0, 0), ("revenue_fact", JUNE, 1, 1, 8.0, 0)]


def get_table_versions(spark, target):
    names = ("payment_fact", "revenue_fact")
    return [PublishedTable(spark, f"{target}/{name}").version() for name in names]


def test_rerun_does_not_duplicate_rows(spark, source_dir, target):
    source_path = source_dir()
    payment_fact(spark, source_path, target)
    assert payment_fact(spark, source_path, target).count() == 1


def test_interrupted_build_resumes_from_uncommitted_fact(
    spark, source_dir, target, stop_at_commit
):
    source_path = source_dir()
    stop_at_commit("revenue_fact")
    with pytest.raises(OSError, match="stopped"):
        build_reporting_models(spark, source_path, target)
    assert get_table_versions(spark, target) == [1, 0]

    for _ in range(2):
        assert_rows(build_reporting_models(spark, source_path, target), TOTALS)
        assert get_table_versions(spark, target) == [1, 1]


def test_rebuilds_facts_when_sources_or_settings_change(spark, source_dir, target):
    source_path = source_dir()
    build_reporting_models(spark, source_path, target)

    pq.write_table(
        arrow_table("ledger", [entry(), entry("e2")]),
        Path(source_path, "ledger.parquet"),
    )
    totals_df = build_reporting_models(spark, source_path, target)
    assert_rows(totals_df.select("total_gbp"), [(80.0,), (16.0,)])
    assert get_table_versions(spark, target) == [1, 2]

    build_reporting_models(spark, source_path, target, Settings(exit_rate="target"))
    assert get_table_versions(spark, target) == [2, 3]


def test_republishing_payment_fact_invalidates_revenue_fact(spark, source_dir, target):
    source_path = source_dir()
    build_reporting_models(spark, source_path, target)
    payment_fact(spark, source_dir(payments=[]), target)
    assert_rows(build_reporting_models(spark, source_path, target), TOTALS)
    assert get_table_versions(spark, target) == [3, 2]


def test_build_reports_all_schema_errors_before_writing(spark, source_dir, target):
    source_path = source_dir()
    pq.write_table(
        arrow_table("ID string, type int", []), Path(source_path, "addresses.parquet")
    )
    with pytest.raises(SchemaMismatch) as excinfo:
        build_reporting_models(spark, source_path, target)
    assert (
        str(excinfo.value)
        == "addresses.externalid is missing; addresses.type is int, not string"
    )
    assert not Path(target).exists()


def test_payment_refresh_recomputes_only_affected_ids(
    spark, source_dir, target, stop_at_commit
):
    initial_sources = {
        "payments": [payment("p1"), payment("p2")],
        "settlements": [settlement("s1", transactionid=None)],
    }
    payment_fact(spark, source_dir(**initial_sources), target)

    # Rename the merchant to identify which rows were recomputed.
    source_path = source_dir(
        payments=[*initial_sources["payments"], payment("p3", loadedat=NEW)],
        settlements=[
            *initial_sources["settlements"],
            settlement("s2", transactionid=None, loadedat=NEW),
        ],
        chain_transactions=[transfer("x1"), transfer("x2", loadedat=NEW)],
        merchants=[{"id": MERCHANT_ID, "merchantname": "Renamed"}],
    )
    stop_at_commit("payment_fact", version=2)
    with pytest.raises(OSError, match="stopped"):
        refresh_payment_fact(spark, source_path, target)

    for _ in range(2):
        fact_df = refresh_payment_fact(spark, source_path, target)
        assert_rows(
            fact_df.select("paymentid", "txhash_count", "client", "refreshed"),
            [
                ("p1", 2, "Renamed", True),
                ("p2", None, "Shop", False),
                ("p3", None, "Renamed", True),
                *[(None, None, "Renamed", True)] * 2,
            ],
        )


def test_ledger_load_restates_existing_transactions(spark, source_dir, target):
    source_path = source_dir(
        payments=[payment("p1"), payment("p2")],
        ledger=[
            entry("first", loadedat=NEW),
            entry("old", transactionid="card"),
            entry(
                "older", transactionid="card", createdat=later(hours=-1), loadedat=NEW
            ),
            entry(
                "out of scope", transactionid="p2", paymentmethod="CARD", loadedat=NEW
            ),
        ],
    )
    for _ in range(2):
        fact_df = refresh_revenue_fact(spark, source_path, target)
        assert_rows(
            fact_df.select(
                "transactionid", "datetime", "net_revenue_in_gbp", "refreshed"
            ),
            [
                ("p1", NOON, 8.0, True),
                ("p2", NOON, None, False),
                ("card", later(hours=-1), 16.0, True),
            ],
        )


def test_revenue_fact_reuses_published_payment_fact(spark, source_dir, target):
    source_path = source_dir()
    payment_fact(spark, source_path, target)
    assert revenue_fact(spark, source_path, target).first().net_revenue_in_gbp == 8.0
    build_reporting_models(spark, source_path, target)
    assert get_table_versions(spark, target) == [1, 1]


def test_client_reports_reuse_corrected_fact_unless_stale(
    spark, source_dir, target, monkeypatch
):
    source_path = source_dir()
    revenue_fact_corrected(spark, source_path, target)
    with monkeypatch.context() as no_rebuild_patch:
        no_rebuild_patch.delattr(Models, "transaction_revenue")
        for report in (monthly_client_revenue, revenue_cube, top_clients):
            assert report(spark, source_path, target).first().net_gbp == 8.0

    pq.write_table(
        arrow_table("ledger", [entry(), entry("e2")]),
        Path(source_path, "ledger.parquet"),
    )
    assert top_clients(spark, source_path, target).first().net_gbp == 16.0


@pytest.mark.parametrize(
    "name",
    [
        "payment_fact",
        "revenue_fact",
        "payment_fact_corrected",
        "revenue_fact_corrected",
        "refresh_payment_fact",
        "refresh_revenue_fact",
        "refresh_reporting_models",
        "publish_from_document_feed",
        "restate_for_lookup_changes",
    ],
)
def test_missing_source_column_prevents_publishing(spark, source_dir, target, name):
    source_path = source_dir()
    invalid_table = arrow_table("payments", [payment()]).drop_columns("sourceamount")
    pq.write_table(invalid_table, Path(source_path, "payments.parquet"))
    with pytest.raises(SchemaMismatch, match="payments.sourceamount is missing"):
        discover_jobs("plans")[name](spark, source_path, target)
    assert not Path(target).exists()


def test_refresh_includes_missed_loads_and_rejects_changed_settings(
    spark, source_dir, target
):
    payment_fact(spark, source_dir(), target)
    missed_payment = payment("november", loadedat=datetime(2020, 11, 5))
    source_path = source_dir(
        payments=[payment(), missed_payment, payment("december", loadedat=NEW)],
        settlements=[settlement()],
    )
    with pytest.raises(ValueError, match="only a full build"):
        refresh_payment_fact(spark, source_path, target, Settings(exit_rate="target"))
    assert_rows(
        refresh_payment_fact(spark, source_path, target).select(
            "paymentid", "refreshed"
        ),
        [("p1", False), ("november", True), ("december", True), ("t-s1", True)],
    )


def test_refresh_recovers_from_failure_between_fact_commits(
    spark, source_dir, target, stop_at_commit
):
    build_reporting_models(spark, source_dir(), target)
    source_path = source_dir(
        payments=[payment(), payment("p2", loadedat=datetime(2020, 11, 5))],
        ledger=[entry(), entry("e2", loadedat=NEW)],
    )
    stop_at_commit("revenue_fact", version=2)
    with pytest.raises(OSError, match="stopped"):
        refresh_reporting_models(spark, source_path, target)
    assert_rows(
        refresh_reporting_models(spark, source_path, target),
        [("payment_fact", JUNE, 2, 2, 160.0, 0), ("revenue_fact", JUNE, 2, 2, 16.0, 1)],
    )
