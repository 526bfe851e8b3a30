"""Tests for schema validation of replicated source loads."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows
from tests.support.tables import arrow_table, entry, frame
from tillbook import PublishedTable
from tillbook.ingest.gate import gate_source_loads


def test_accepts_compatible_schema_drift_and_quarantines_invalid_loads_until_fixed(
    spark, tmp_path, target, stop_at_commit
):
    def write_landing_file(path: str, table: pa.Table) -> None:
        file = tmp_path / "landing" / "ledger" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, file)

    def run_ingestion():
        return gate_source_loads(spark, str(tmp_path / "landing"), target)

    a, b, c, d = (arrow_table("ledger", [entry(id)]) for id in "abcd")
    reordered = a.select(a.column_names[::-1]).append_column("note", [["x"]])
    write_landing_file(
        "first.parquet",
        reordered.rename_columns([name.upper() for name in reordered.column_names]),
    )
    write_landing_file("second + 1/sound.parquet", b)
    write_landing_file("second + 1/thin.parquet", c.drop_columns("amount"))
    write_landing_file(
        "third/0.parquet",
        d.drop_columns("createdat").append_column("createdat", [["noon"]]),
    )
    published_table = PublishedTable(spark, f"{target}/gated_ledger")

    stop_at_commit("gated_ledger")
    with pytest.raises(OSError, match="stopped"):
        run_ingestion()
    for _ in range(2):
        report = run_ingestion()
        assert published_table.version() == 1
    assert_rows(
        report.drop("source_table", "held_in"),
        [
            ("first.parquet", [], [], ["note"], True, 1, 1),
            ("second + 1", ["amount"], [], [], False, 2, 0),
            ("third", [], ["createdat"], [], False, 1, 0),
        ],
    )
    quarantine_path = report.where("NOT accepted").first().held_in
    reader = spark.read.schema(
        "id string, _held struct<load: string, missing: array<string>>"
    )
    assert_rows(
        reader.parquet(f"{quarantine_path}/*").select("id", "_held.*"),
        [
            ("b", "second + 1", ["amount"]),
            ("c", "second + 1", ["amount"]),
            ("d", "third", []),
        ],
    )

    write_landing_file("second + 1/thin.parquet", c)
    assert_rows(run_ingestion().select("stored_rows"), [(1,), (2,), (0,)])
    write_landing_file("third/1.parquet", d)
    assert_rows(
        run_ingestion().select("row_count", "stored_rows"), [(1, 1), (2, 2), (2, 0)]
    )
    assert_rows(published_table.read(), frame(spark, "ledger", map(entry, "abc")))
