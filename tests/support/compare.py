"""Compare a job's output with expected rows, ignoring order but counting duplicates."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(
    sql: str, source_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        types = [str(dtype).lower().replace(" ", "") for dtype in result.types]
        columns = [
            (n, _SPARK_TYPES.get(dtype, dtype))
            for n, dtype in zip(result.columns, types)
        ]
        return columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, source_dir: str | Path) -> int:
    """Assert that column names, types and rows match the query, and return the row count."""
    expected_dtypes, expected_rows = run_sql(sql, source_dir)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_rows(actual_df, expected_rows)
    return len(expected_rows)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order.

    Doubles are compared with a tolerance because summation order affects rounding. All other
    values must be equal.
    """
    actual_groups = _group_by_exact_values(actual)
    expected_groups = _group_by_exact_values(expected)
    unexpected, missing = [], []
    for key in actual_groups.keys() | expected_groups.keys():
        unmatched = expected_groups.get(key, [])
        for row in actual_groups.get(key, []):
            matching_row = next(
                (other for other in unmatched if _floats_close(row, other)), None
            )
            if matching_row is None:
                unexpected.append(row)
            else:
                unmatched.remove(matching_row)
        missing += unmatched
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _group_by_exact_values(
    rows: DataFrame | Iterable[Sequence],
) -> dict[tuple, list[tuple]]:
    groups: dict[tuple, list[tuple]] = {}
    for row in rows.collect() if isinstance(rows, DataFrame) else rows:
        values = tuple(
            tuple(value) if isinstance(value, list) else value for value in row
        )
        key = tuple(float if isinstance(value, float) else value for value in values)
        groups.setdefault(key, []).append(values)
    return groups


def _floats_close(row: tuple, other: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8)
        for a, b in zip(row, other)
        if isinstance(a, float)
    )
