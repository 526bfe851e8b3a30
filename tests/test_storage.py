"""Tests for published tables and the shared folder for intermediate data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows
from tests.support.disk import list_materialized_tables
from tests.support.tables import frame
from tillbook import PublishedTable
from tillbook.storage import files
from tillbook.storage.versions import commit_manifest, get_latest_version
from tillbook.storage.workspace import materialize, materialize_steps, get_shared_folder


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, "key string, value int", values)


@pytest.fixture
def table(spark, target):
    return PublishedTable(spark, f"{target}/table")


def test_read_before_publish_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_publish_overwrites_table_with_snapshot_isolation(table, rows):
    snapshot_df = table.publish(rows(("a", 1)), notes={"load": 1}).read()
    table.publish(rows(("b", 2)))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("b", 2)])
    assert table.notes() == {}
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True]


def test_upsert_replaces_all_rows_for_key(table, rows):
    table.publish(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("", 5), (None, 6)))
    table.upsert(
        rows(("a", 7), (None, 8), (None, 8)), ["key"], remove=rows(("a", 0), ("b", 0))
    )
    assert_rows(table.read(), [("a", 7), ("c", 4), ("", 5), (None, 8), (None, 8)])
    table.upsert(rows(("b", 9)), ["key"], remove=rows((None, 0)))
    assert_rows(table.read(), [("a", 7), ("b", 9), ("c", 4), ("", 5)])


def test_compaction_preserves_rows_notes_and_partitions(spark, target, rows):
    table = PublishedTable(spark, target, max_changes=2)
    table.publish(
        rows(("a", 1), ("b", None)), partition_by=["value"], notes={"first": 1}
    )
    table.upsert(rows(("a", 2)), ["key"]).upsert(
        rows(("c", 2)), ["key"], notes={"last": 3}
    )
    assert_rows(table.read(), [("a", 2), ("b", None), ("c", 2)])
    assert table.notes() == {"first": 1, "last": 3}
    assert all("/value=" in path for path in table.read().inputFiles())
    assert len(table.unused_folders()) == 3


@pytest.mark.parametrize("by_key", [False, True])
def test_small_changes_are_compacted_without_rewriting_snapshot(
    spark, target, rows, by_key
):
    base_rows = [(str(i), i) for i in range(5000)]
    table = PublishedTable(spark, target, max_changes=2).publish(rows(*base_rows))
    base_files = set(table.read().inputFiles())
    if by_key:
        table.upsert(rows(("a", 0)), ["key"], remove=rows(base_rows.pop()))
        table.upsert(rows(("a", 1), ("a", 2)), ["key"])
    else:
        table.append(rows(("a", 1))).append(rows(("a", 2)))
    assert_rows(table.read(), [*base_rows, ("a", 1), ("a", 2)])
    assert (
        base_files < set(table.read().inputFiles()) and len(table.unused_folders()) == 2
    )


def test_failed_commit_leaves_table_unchanged(table, rows, stop_at_commit):
    table.append(rows(("a", 1)))
    stop_at_commit("table", version=2)
    with pytest.raises(OSError, match="stopped"):
        table.append(rows(("b", 2)))
    assert_rows(table.read(), [("a", 1)])
    assert_rows(table.append(rows(("b", 2))).read(), [("a", 1), ("b", 2)])


def test_empty_partitioned_table_preserves_schema(table, rows):
    empty_df = table.publish(rows(), partition_by=["key"]).read()
    assert (empty_df.dtypes, empty_df.count()) == (rows().dtypes, 0)


def test_rejects_incompatible_write_mode_or_schema(table, rows):
    table.publish(rows(("a", 1))).upsert(rows(("a", 2)), ["key"])
    with pytest.raises(ValueError, match="changed by key"):
        table.append(rows(("a", 3)))
    with pytest.raises(ValueError, match="holds the columns"):
        table.upsert(rows(("a", 3)).drop("value"), ["key"])


def test_create_text_does_not_overwrite_existing_file(spark, target):
    files.create_text(spark, f"{target}/note", "first é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{target}/note", "second")
    assert files.read_text(spark, f"{target}/note") == "first é"
    assert files.list_names(spark, target) == ["note"]


def test_get_latest_version_tracks_each_commit(spark, target):
    for version in range(20):
        assert get_latest_version(spark, target) == version
        commit_manifest(spark, target, version + 1, {})


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    paths = materialize(rows(("a", 1))).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_materialize_has_low_storage_overhead(spark):
    tables_before = list_materialized_tables(spark)
    row_count = 20_000
    digest_bytes = 16
    materialize(spark.range(0, row_count, 1, 1).selectExpr("md5(string(id)) AS digest"))
    (table_path,) = list_materialized_tables(spark) - tables_before
    assert (
        files.get_folder_size(spark, str(table_path)) < 1.4 * digest_bytes * row_count
    )


def test_materialize_steps_cleans_up_only_its_own_tables(spark, rows):
    df = materialize(rows(("a", 1)))
    tables_before = list_materialized_tables(spark)
    result = materialize_steps(
        lambda: materialize_steps(lambda: materialize(df)).union(df)
    )
    assert len(list_materialized_tables(spark) ^ tables_before) == 1
    assert_rows(result.union(df), [("a", 1)] * 3)


def test_remove_temporary_folder_rejects_unmanaged_path(spark, tmp_path):
    with pytest.raises(ValueError, match="not a temporary folder"):
        files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.is_dir()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(make_session("local[2]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_session(master))
