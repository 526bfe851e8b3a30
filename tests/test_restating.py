"""Test restating facts from the document feed and lookup changes, and querying them by name."""

from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import (
    DEFAULT_TABLES,
    MERCHANT_ID,
    delivery,
    make_destinations,
    document,
    entry,
    later,
    payment,
    rate,
    make_routes,
    transfer,
)
from tillbook import Location, Models, PublishedTable, Sources
from tillbook.plans.catalog import publish_and_report, query_monthly_vendor_totals
from tillbook.plans.feed import publish_from_document_feed
from tillbook.plans.lookups import restate_for_lookup_changes
from tillbook.plans.publish import payment_fact
from tillbook.plans.refresh import refresh_payment_fact
from tillbook.sources.schemas import MODEL_SOURCES
from tillbook.sources.tables import SchemaMismatch

JUNE = date(2020, 6, 1)
FACTS = ("payment_fact", "revenue_fact")


def get_table_versions(spark, target, names=FACTS):
    return [PublishedTable(spark, f"{target}/{name}").version() for name in names]


def assert_facts_equal(spark, target, models):
    for name in FACTS:
        published_df = PublishedTable(spark, f"{target}/{name}").read().drop("month")
        assert_rows(published_df, getattr(models, name))


def restated_ids(spark, target, fact_name):
    """Return the IDs in the most recent write to the fact table."""
    latest_dir = max(Path(target, fact_name, "data").iterdir())
    return {row[0] for row in spark.read.parquet(str(latest_dir)).collect()}


def test_document_feed_updates_both_facts_after_failed_commits(
    spark, source_dir, target, stop_at_commit
):
    confirmed = {"state": "confirmed", "updated": later(hours=1)}
    payloads = [
        document(
            "moved", paymentId="p2", txHash="m", destinations=["new"], **confirmed
        ),
        document("failed", paymentId="p3", state="failed", updated=later(hours=1)),
        document("top-up", paymentId="p2", txHash="t", addressId="top", **confirmed),
        document("kept", paymentId="p1", state="confirmed", updated=later(hours=-1)),
        "{",
    ]
    payment_by_transfer = {"moved": "p1", "failed": "p3", "kept": "p4"}
    input_dir = source_dir(
        payments=[payment(f"p{i}") for i in range(1, 5)],
        chain_transactions=[
            transfer(id, paymentid=payment_id)
            for id, payment_id in payment_by_transfer.items()
        ],
        destinations=make_destinations("moved", "old"),
        addresses=[{"id": "top", "type": "topup"}],
        transaction_documents=[delivery(*pair) for pair in enumerate(payloads)],
    )
    for table in ("destinations", "revenue_fact"):
        stop_at_commit(table, version=2)
        with pytest.raises(OSError, match="stopped"):
            publish_from_document_feed(spark, input_dir, target)

    revenue_df = publish_from_document_feed(spark, input_dir, target)
    assert_rows(
        revenue_df.select(
            "transactionid", "transaction_type", "txhash", "wallet_address"
        ),
        [
            ("p1", "payment", None, None),
            ("p2", "payment", "m", "new"),
            ("p2", "topup", "t", None),
            ("p3", "payment", None, None),
            ("p4", "payment", "hash-kept", None),
        ],
    )
    assert restated_ids(spark, target, "revenue_fact") == {"p1", "p2", "p3"}
    tables = (*FACTS, "chain_transactions", "destinations")
    versions_before = get_table_versions(spark, target, tables)
    publish_from_document_feed(spark, input_dir, target)
    assert get_table_versions(spark, target, tables) == versions_before

    with pytest.raises(ValueError, match="follows the document feed"):
        refresh_payment_fact(spark, input_dir, target)
    restate_for_lookup_changes(spark, input_dir, target)
    assert_rows(
        PublishedTable(spark, f"{target}/revenue_fact").read().drop("month"), revenue_df
    )


def test_feed_facts_match_full_rebuild_from_merged_tables(spark, awkward_dir, target):
    publish_from_document_feed(spark, awkward_dir, target)
    names = ("chain_transactions", "destinations")
    merged_tables = {
        name: PublishedTable(spark, f"{target}/{name}").read() for name in names
    }
    assert_facts_equal(
        spark, target, Models.open(spark, awkward_dir).with_tables(**merged_tables)
    )


def test_lookup_changes_restate_only_dependent_rows(
    spark, source_dir, target, stop_at_commit
):
    other_merchant = {"merchantid": "PM-00CR9"}
    rows = {
        "payments": [
            payment(),
            payment("euros", sourcecurrency="EUR", **other_merchant),
            payment("same", **other_merchant),
        ],
        "ledger": [
            entry(),
            entry("e2", transactionid="adjustment", remarks="ops#named#refund"),
        ],
    }
    restate_for_lookup_changes(spark, source_dir(**rows), target)
    input_dir = source_dir(
        **rows,
        merchant_routes=make_routes(MERCHANT_ID, "acme", "acme"),
        merchants=[
            *DEFAULT_TABLES["merchants"],
            {"id": "named", "merchantname": "Named"},
        ],
        fx_rates=[rate("USD", "0.80", "0.75")],
    )
    stop_at_commit("revenue_fact", version=2)
    with pytest.raises(OSError, match="stopped"):
        restate_for_lookup_changes(spark, input_dir, target)

    changes_df = restate_for_lookup_changes(spark, input_dir, target)
    assert_rows(
        changes_df.where("model = 'revenue_fact'").drop(
            "model", "month", "legal_entity", "vendor"
        ),
        [("Shop", 1, 1, 8.0, 16.0), (None, 3, 2, 8.0, 0.0), ("Named", 0, 1, 0.0, 8.0)],
    )
    assert_facts_equal(spark, target, Models.open(spark, input_dir))
    assert restated_ids(spark, target, "payment_fact") == {"p1", "euros"}
    assert restated_ids(spark, target, "revenue_fact") == {"p1", "euros", "adjustment"}
    restate_for_lookup_changes(spark, input_dir, target)
    assert get_table_versions(spark, target) == [2, 2]


def test_facts_from_named_sources_are_queryable_in_sql_at_latest_version(
    spark, source_dir, tmp_path, target
):
    session = spark.newSession()
    sources = Sources(session, source_dir())
    for name in MODEL_SOURCES:
        sources.read(name).createOrReplaceTempView(f"my_{name}")
    sources.ledger.write.json(path := str(tmp_path / "ledger"))
    tables = {name: f"my_{name}" for name in MODEL_SOURCES} | {
        "ledger": Location(path, "json")
    }

    assert_rows(
        publish_and_report(session, tables, target), [("acme", JUNE, 1, 80.0, 8.0, 0.0)]
    )
    assert_rows(
        session.sql("SELECT client, net_revenue_in_gbp FROM revenue_fact"),
        [("Shop", 8.0)],
    )
    assert get_table_versions(session, target) == [1, 1]

    payment_fact(session, source_dir(payments=[payment(), payment("p2")]), target)
    assert_rows(
        query_monthly_vendor_totals(session), [("acme", JUNE, 2, 160.0, 8.0, 0.0)]
    )


def test_invalid_named_sources_are_reported_before_writing(spark, source_dir, target):
    session = spark.newSession()
    sources = Sources(session, source_dir())
    sources.payments.drop("sourceamount").createOrReplaceTempView("thin")
    tables = {name: Location(sources.path(name)) for name in MODEL_SOURCES}
    with pytest.raises(
        SchemaMismatch, match="payments.sourceamount is missing; addresses .* absent"
    ):
        publish_and_report(
            session, tables | {"payments": "thin", "addresses": "absent"}, target
        )
    assert not Path(target).exists()
