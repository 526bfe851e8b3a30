"""Shared pytest fixtures: the Spark session, source directories and fault injection."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import SKEW_CONF, write_edge_case_sources
from tests.support.tables import write_sources
from tillbook.storage import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session. Its time zone observes DST to expose time-zone-dependent jobs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def source_dir(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that writes tables to a new source directory and returns its path."""
    counter = count()
    return lambda **tables: write_sources(
        tmp_path / f"sources-{next(counter)}", **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crowding(configure) -> None:
    configure(SKEW_CONF)


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Return a function that fails one table write after the data is written but before commit."""

    def inject_failure(table: str, version: int = 1) -> None:
        create_text = files.create_text
        pending = [f"/{table}/versions/{version:010d}"]

        def fail_once(spark: SparkSession, path: str, text: str) -> None:
            if pending and pending[0] in path:
                raise OSError(f"stopped at {pending.pop()}")
            create_text(spark, path, text)

        monkeypatch.setattr(files, "create_text", fail_once)

    return inject_failure
