"""Tests for raw document ingestion, upserts, state history and the schema drift audit."""

import json
from datetime import datetime

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import (
    NOON,
    delivery,
    make_destinations,
    document,
    later,
    transfer,
)
from tillbook import PublishedTable
from tillbook.audits.schema_drift import document_schema_drift
from tillbook.ingest.documents import (
    load_document_files,
    load_transaction_documents,
    unnest_document_wallets,
)
from tillbook.ingest.history import transaction_state_history
from tillbook.ingest.merge import sync_destinations, upsert_chain_transactions

DOCUMENT_JSON = json.dumps(document())


def make_deliveries(*bodies, first_id=0):
    return [delivery(first_id + index, body) for index, body in enumerate(bodies)]


def test_invalid_deliveries_are_quarantined_with_reason(spark, source_dir, target):
    # Synthetic, deliberately corrupted bodies.
    malformed = [
        "",
        "null",
        "7",
        DOCUMENT_JSON[:-1],
        DOCUMENT_JSON + " x",
        DOCUMENT_JSON + DOCUMENT_JSON,
        f"{DOCUMENT_JSON},{DOCUMENT_JSON}",
        f"{DOCUMENT_JSON}]",
    ]
    malformed += [
        f"[{DOCUMENT_JSON}]",
        DOCUMENT_JSON.replace('"', "'"),
        DOCUMENT_JSON.replace('"__v": 0', '"__v": NaN'),
    ]
    invalid_id_docs = [
        {},
        {**document(), "_id": "x1"},
        document(""),
        document(7),
        document(None),
    ]
    times = [
        "2020-02-30T00:00:00Z",
        "2020-06-01",
        "2020-06-01T12:00:00+02:00",
        1591012800,
        None,
    ]
    invalid_timestamp_docs = [document(updatedAt={"$date": time}) for time in times]
    bodies_by_reason = {"no_body": [None], "not_a_json_object": malformed}
    bodies_by_reason |= {
        "no_id": invalid_id_docs,
        "no_update_time": invalid_timestamp_docs,
    }
    deliveries = make_deliveries(
        *[body for bodies in bodies_by_reason.values() for body in bodies],
        DOCUMENT_JSON,
    )

    loaded_df = load_transaction_documents(
        spark, source_dir(transaction_documents=deliveries), target
    )

    assert_rows(loaded_df.select("deliveryid"), [(len(deliveries) - 1,)])
    expected_reasons = [
        reason for reason, bodies in bodies_by_reason.items() for _ in bodies
    ]
    assert_rows(
        PublishedTable(spark, f"{target}/rejected_documents").read(),
        [(*row.values(), reason) for row, reason in zip(deliveries, expected_reasons)],
    )


def test_load_tolerates_type_mismatches_and_duplicate_json_keys(spark, source_dir):
    bodies = [
        document(
            state="a",
            decimals="six",
            isTestnet={"x": [1]},
            payment=[],
            minedTimestamp=3,
        ),
        document(state="b", details={"sources": {"address": "w"}}),
        ' \n{"state": "first", '
        + json.dumps(document(state="c"), indent=2)[1:]
        + "\r\n",
    ]
    loaded_df = load_transaction_documents(
        spark, source_dir(transaction_documents=make_deliveries(*bodies))
    )
    assert_rows(
        loaded_df.select("_id", "updatedat", "state"), [("x1", NOON, s) for s in "abc"]
    )


@pytest.mark.parametrize("one_per_file", [False, True])
def test_loads_documents_from_nested_directories(spark, tmp_path, target, one_per_file):
    new_york_dst_gap = datetime(2020, 3, 8, 2, 30, 0, 5000)
    documents = [
        document("a", new_york_dst_gap, sources=["w", None]),
        document("b"),
        {},
    ]
    nested_dir = tmp_path / "landing" / "nested"
    nested_dir.mkdir(parents=True)
    if one_per_file:
        for index, fields in enumerate(documents):
            (nested_dir / f"{index}.json").write_text(json.dumps(fields, indent=2))
    else:
        (nested_dir / "all.json").write_text("\n\n".join(map(json.dumps, documents)))

    loaded_df = load_document_files(spark, str(nested_dir.parent), target, one_per_file)

    assert_rows(
        loaded_df.select("_id", "updatedat", "sources"),
        [("a", new_york_dst_gap, ["w", None]), ("b", NOON, None)],
    )
    rejected_df = PublishedTable(spark, f"{target}/rejected_documents").read()
    assert_rows(rejected_df.select("body"), [("{}",)])
    assert (
        loaded_df.select("deliveryid")
        .union(rejected_df.select("deliveryid"))
        .distinct()
        .count()
        == 3
    )


def test_unnests_wallets_from_latest_document_version(spark, source_dir, target):
    deliveries = make_deliveries(
        document(updated=later(hours=1), sources=["a", None, "a"], destinations=[]),
        document(sources=["old"], destinations=["old"]),
    )
    unnest_document_wallets(spark, source_dir(transaction_documents=deliveries), target)
    sources_df = PublishedTable(spark, f"{target}/document_sources").read()
    assert_rows(sources_df, [("x1", 0, "a"), ("x1", 1, None), ("x1", 2, "a")])
    assert PublishedTable(spark, f"{target}/document_destinations").read().isEmpty()


def test_upsert_keeps_latest_version(spark, source_dir, target, stop_at_commit):
    source_path = source_dir(
        chain_transactions=[
            transfer(id, state="stored") for id in ("older", "tied", "newer")
        ],
        transaction_documents=make_deliveries(
            document("older", later(seconds=-1), __v=9, state="fed"),
            document("tied", state="fed"),
            document("newer", __v=1, state="fed"),
            document("new", state="fed first"),
            document("new", state="fed last"),
            "cut off {",
        ),
    )
    table = PublishedTable(spark, f"{target}/chain_transactions")
    stop_at_commit("chain_transactions", version=2)
    with pytest.raises(OSError, match="stopped"):
        upsert_chain_transactions(spark, source_path, target)
    assert_rows(table.read().select("state"), [("stored",)] * 3)

    merged_df = upsert_chain_transactions(spark, source_path, target)
    assert_rows(
        merged_df.select("_id", "state", "paymentid", "action"),
        [
            ("older", "stored", "p1", "unchanged"),
            ("tied", "stored", "p1", "unchanged"),
            ("newer", "fed", None, "updated"),
            ("new", "fed last", None, "inserted"),
        ],
    )

    rerun_df = upsert_chain_transactions(spark, source_path, target)
    assert_rows(rerun_df.drop("action"), merged_df.drop("action"))
    assert table.version() == 2
    assert PublishedTable(spark, f"{target}/rejected_deliveries").read().count() == 1


@pytest.mark.parametrize("stopped", ["destinations", "destination_versions"])
def test_destinations_sync_to_latest_version_after_failed_commit(
    spark, source_dir, target, stop_at_commit, stopped
):
    parent_ids = ("shorter", "emptied", "stale")
    source_path = source_dir(
        chain_transactions=[transfer(id) for id in parent_ids],
        destinations=[
            row
            for id in (*parent_ids, "orphan")
            for row in make_destinations(id, "a", "b")
        ],
        transaction_documents=make_deliveries(
            document("shorter", __v=1, destinations=[None]),
            document("emptied", __v=1),
            document("stale", later(days=-1), destinations=["z"]),
        ),
    )
    stop_at_commit(stopped, version=2)
    with pytest.raises(OSError, match="stopped"):
        sync_destinations(spark, source_path, target)

    unchanged = [
        (id, n, wallet) for id in ("stale", "orphan") for n, wallet in enumerate("ab")
    ]
    for _ in range(2):
        assert_rows(
            sync_destinations(spark, source_path, target),
            [("shorter", 0, None), *unchanged],
        )


def test_late_arriving_version_splits_existing_history_interval(
    spark, source_dir, target
):
    def load_history(deliveries):
        source_path = source_dir(transaction_documents=deliveries)
        return transaction_state_history(spark, source_path, target)

    initial_batch = make_deliveries(
        *[document(updated=later(hours=n), state="pending") for n in (0, 2)],
        document("x2"),
    )
    unchanged_row = ("x2", 1, None, NOON, None, True)
    assert_rows(
        load_history(initial_batch),
        [("x1", 1, "pending", NOON, None, True), unchanged_row],
    )

    assert_rows(
        load_history(
            make_deliveries(
                document(updated=later(hours=1), state="failed"), first_id=10
            )
        ),
        [
            ("x1", 1, "pending", NOON, later(hours=1), False),
            ("x1", 2, "failed", later(hours=1), later(hours=2), False),
            ("x1", 3, "pending", later(hours=2), None, True),
            unchanged_row,
        ],
    )


def test_schema_drift_counts_each_document_once_per_path_and_type(spark, source_dir):
    deliveries = [
        delivery(1, '{"a": [[1, 2.5], {"b": null}], "c": "1", "c": "2"}'),
        delivery(2, '{"a": true, "c": "' + "long " * 5000 + '"}', later(days=1)),
        *make_deliveries("{}", "[1]", '{"a": NaN}', '{"a": 1} x', None, first_id=3),
    ]
    drift_df = document_schema_drift(
        spark, source_dir(transaction_documents=deliveries)
    )
    fields_seen_once = [("a", "array"), ("a[]", "array"), ("a[]", "object")]
    fields_seen_once += [("a[][]", "number"), ("a[].b", "null")]
    assert_rows(
        drift_df,
        [
            *[(*field, 1, NOON, NOON) for field in fields_seen_once],
            ("a", "boolean", 1, later(days=1), later(days=1)),
            ("c", "string", 2, NOON, later(days=1)),
        ],
    )


# Synthetic unknown fields that exceed the default limits of JSON parsers.
EXTREME_FIELDS = [
    '"deep": ' + "[" * 1100 + "]" * 1100,
    '"long": ' + "7" * 1200,
    f'"{"n" * 60_000}": 1',
]


def test_load_accepts_extreme_unknown_fields_and_rejects_forged_end_markers(
    spark, source_dir
):
    valid = [f"{{{field}, {DOCUMENT_JSON[1:]}" for field in EXTREME_FIELDS]
    forged = [
        f'{DOCUMENT_JSON},{{"_end_of_body":{value}}}] garbage'
        for value in ("true", '""')
    ]
    source_path = source_dir(transaction_documents=make_deliveries(*valid, *forged))
    assert_rows(
        load_transaction_documents(spark, source_path).select("deliveryid"),
        [(0,), (1,), (2,)],
    )


def test_schema_drift_handles_deep_nesting_and_skips_malformed_json(spark, source_dir):
    valid = [f"{{{field}}}" for field in EXTREME_FIELDS] + [
        ' {"a\\u0062\\":" :"x:", "": {}}\n',
        "{}",
    ]
    malformed = [
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": [1}',
        '{"a" "b"}',
        '{"a": s}',
        '{"a": "\t"}',
        "{}{}",
    ]
    drift_df = document_schema_drift(
        spark, source_dir(transaction_documents=make_deliveries(*valid, *malformed))
    )
    expected = [("deep" + "[]" * depth, "array") for depth in range(1100)]
    expected += [
        ("long", "number"),
        ("n" * 60_000, "number"),
        ('ab":', "string"),
        ("", "object"),
    ]
    assert_rows(drift_df.select("path", "json_type"), expected)
