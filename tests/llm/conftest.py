"""Fixtures for reading the sample corpus."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample(corpus_dir) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a sample corpus table as tuples."""

    def read_columns(table: str, *columns: str) -> list[tuple]:
        rows = pq.read_table(f"{corpus_dir}/{table}.parquet", columns=list(columns))
        return [tuple(row.values()) for row in rows.to_pylist()]

    return read_columns
