"""Test shuffle volume when tables are too large to broadcast."""

import pytest

from tests.support.compare import assert_rows
from tests.support.events import recorded
from tests.support.tables import (
    make_destinations,
    entry,
    frame,
    later,
    payment,
    transfer,
)
from tillbook import Models, PublishedTable
from tillbook.ingest.exports import merge_export
from tillbook.operators.joins import lookup
from tillbook.operators.search import find_nearest_origins
from tillbook.operators.sieve import MAX_PLAIN_KEY_BYTES_SETTING, sieved_lookup
from tillbook.plans.publish import PAYMENT_FACT, FactTable, ensure_facts_published
from tillbook.plans.refresh import restate_payments, restate_revenue

LARGE_ROW_COUNT = 5000
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_PLAIN_KEY_BYTES_SETTING: "0",
}


@pytest.fixture
def outgrown(configure) -> None:
    configure(LARGE_TABLE_CONF)


@pytest.mark.parametrize("slots", [1, 1 << 20], ids=["full", "roomy"])
@pytest.mark.parametrize(("how", "nulls_match"), [("left", True), ("inner", False)])
def test_prefiltered_lookup_matches_plain_lookup(
    spark, monkeypatch, slots, how, nulls_match
):
    monkeypatch.setattr("tillbook.operators.sieve._SLOTS", slots)
    df = frame(
        spark, "id long", [(key,) for key in [*range(-5, 600), 3, None, 1 << 40]]
    )
    lookup_df = frame(
        spark, "key int, value int", [(key, 1) for key in [*range(0, 900, 3), 3, None]]
    )
    args = df, lookup_df, {"key": "id"}, how, nulls_match
    assert_rows(sieved_lookup(*args), lookup(*args))


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path, outgrown):
    def make_df(*rows):
        return frame(spark, "key string, value int", rows)

    unchanged_rows = [(str(i), i) for i in range(LARGE_ROW_COUNT)]
    table = PublishedTable(spark, tmp_path / "table")
    table.publish(make_df(*unchanged_rows, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(make_df(("a", 2), ("c", 2), (None, 2)), ["key"])
    table.upsert(make_df(("a", 3), ("a", 3)), ["key"], remove=make_df(("b", 0)))
    with recorded(spark, tmp_path / "events") as log:
        assert_rows(
            table.read(), [*unchanged_rows, ("a", 3), ("a", 3), ("c", 2), (None, 2)]
        )
    assert log.rows_shuffled() < LARGE_ROW_COUNT / 10


def test_restatement_shuffles_only_affected_rows(
    spark, source_dir, target, tmp_path, configure
):
    ids = [f"p{i}" for i in range(LARGE_ROW_COUNT)]
    tables = {
        "payments": [payment(id) for id in ids],
        "chain_transactions": [transfer(f"x{id}", paymentid=id) for id in ids],
        "destinations": [
            row for id in ids for row in make_destinations(f"x{id}", f"w{id}")
        ],
        "ledger": [entry(f"e{id}", transactionid=id) for id in ids],
    }
    payment_table, revenue_table = ensure_facts_published(
        Models.open(spark, source_dir(**tables)), target
    )
    tables["chain_transactions"].append(transfer("late", paymentid="p1"))
    models = Models.open(spark, source_dir(**tables))
    affected_ids_df = frame(spark, "id string", [("p1",)])
    expected = [tuple(row) for row in models.revenue_fact.collect()]

    configure(LARGE_TABLE_CONF)
    with recorded(spark, tmp_path / "events") as log:
        restate_payments(payment_table, models, affected_ids_df, {})
        restate_revenue(
            revenue_table, payment_table.read(), models, affected_ids_df, {}
        )
    assert_rows(revenue_table.read(), expected)
    assert log.rows_shuffled() < LARGE_ROW_COUNT / 10


def test_publish_partitions_fact_by_month_without_shuffle(spark, target, tmp_path):
    rows = [(f"p{days}", later(days=days)) for days in range(90)] + [("undated", None)]
    table = FactTable(spark, target, PAYMENT_FACT)
    with recorded(spark, tmp_path / "events") as log:
        published_df = table.publish(
            frame(spark, "paymentid string, createdat timestamp_ntz", rows)
        )
    assert_rows(published_df, rows)
    assert all("/month=" in path for path in published_df.inputFiles())
    assert log.rows_shuffled() == 0


def test_merge_export_rewrites_ledger_only_on_large_overlap(
    spark, tmp_path, outgrown, monkeypatch
):
    def make_export(entry_numbers):
        return frame(spark, "ledger", [entry(f"e{i}") for i in entry_numbers])

    monkeypatch.setattr("tillbook.storage.published._NEGLIGIBLE_BYTES", 0)
    table = PublishedTable(spark, tmp_path / "ledger")
    for start in range(1, 3 * LARGE_ROW_COUNT, LARGE_ROW_COUNT):
        merge_export(
            table,
            f"from {start}",
            make_export([0, *range(start, start + LARGE_ROW_COUNT)]),
        )
    expected = [("e0", 3), *[(f"e{i}", 1) for i in range(1, 3 * LARGE_ROW_COUNT + 1)]]
    with recorded(spark, tmp_path / "events") as log:
        assert_rows(table.read().select("id", "copies"), expected)
    assert table.unused_folders() == [] and log.rows_shuffled() < LARGE_ROW_COUNT / 10

    merge_export(table, "whole", make_export(range(3 * LARGE_ROW_COUNT + 1)))
    assert_rows(
        table.read().select("id", "copies"),
        [(id, copies + 1) for id, copies in expected],
    )
    assert len(table.unused_folders()) == 4


def test_graph_search_shuffles_only_traversed_edges(spark, tmp_path, outgrown):
    edges = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        *[(f"u{n}", f"v{n}") for n in range(LARGE_ROW_COUNT)],
    ]
    inputs_df, outputs_df = (
        frame(
            spark,
            "link string, node string",
            [(">".join(edge), edge[endpoint]) for edge in edges],
        )
        for endpoint in (0, 1)
    )
    with recorded(spark, tmp_path / "events") as log:
        reachable_df = find_nearest_origins(
            frame(spark, "node string", [("a",)]), inputs_df, outputs_df
        )
    assert_rows(reachable_df, [("a", 0, "a"), ("b", 1, "a"), ("c", 2, "a")])
    assert log.rows_shuffled() < LARGE_ROW_COUNT / 10
