"""Schema validation for replicated loads: store valid loads and quarantine the rest.

Spark reads a column missing from a file as nulls, so such a load would silently produce null
amounts. Extra columns and differences in column case or order are allowed.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.sources.schemas import (
    REPLICATED_SOURCES,
    SCHEMAS,
    Drift,
    detect_schema_drift,
)
from tillbook.storage import files
from tillbook.storage.files import ParquetFileMetadata
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import resolve_output_folder

_VALIDATION_RESULTS_SCHEMA = """
    source_table string, load string, missing array<string>, mistyped array<string>,
    extra array<string>, accepted boolean, row_count bigint, stored_rows bigint, held_in string
"""


@dataclass(frozen=True)
class _Load:
    name: str
    parts: Sequence[ParquetFileMetadata]
    drift: Drift

    @property
    def accepted(self) -> bool:
        return not self.drift.missing and not self.drift.mistyped


def validate_and_store_loads(
    spark: SparkSession, source: str, landing_dir: str, target_dir: str
) -> dict:
    """Validate and store a source's new or corrected loads, and return all results by load name.

    The results are committed atomically with the accepted rows, so no load is stored twice.
    """
    table = PublishedTable(spark, f"{target_dir}/gated_{source}")
    results = dict(table.notes().get("loads", {}))
    pending_loads = {}
    for name in files.list_names(spark, landing_dir):
        previous_result = results.get(name, {})
        if not previous_result.get("accepted"):
            parts = files.list_parquet_files(spark, f"{landing_dir}/{name}")
            if parts and _digest(parts) != previous_result.get("files"):
                pending_loads[name] = parts
    if not pending_loads:
        return results

    loads = _check_load_schemas(spark, source, pending_loads)
    quarantine_dir = f"{target_dir}/quarantine/{source}/{uuid4().hex}"
    _quarantine_loads(
        spark, [load for load in loads if not load.accepted], quarantine_dir
    )
    for load in loads:
        row_count = sum(part.rows for part in load.parts)
        results[load.name] = load.drift._asdict() | {
            "accepted": load.accepted,
            "row_count": row_count,
            "stored_rows": row_count if load.accepted else 0,
            "held_in": None if load.accepted else quarantine_dir,
            "files": _digest(load.parts),
        }
    paths = [part.path for load in loads if load.accepted for part in load.parts]
    table.append(spark.read.schema(SCHEMAS[source]).parquet(*paths), {"loads": results})
    return results


def gate_source_loads(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store replicated loads that match their declared schema, and quarantine the rest.

    A load is a Parquet file, or a folder of them, in `<source>/<table>/`. A missing or mistyped
    column in any file quarantines the whole load until it is resubmitted with different files.
    Accepted rows are appended to `gated_<table>`. Returns validation results for all loads so far.
    """
    folder = resolve_output_folder(spark, target_dir)

    def ingest_source(source: str) -> list[dict]:
        results = validate_and_store_loads(
            spark, source, f"{source_dir}/{source}", folder
        )
        return [
            {"source_table": source, "load": name, **result}
            for name, result in results.items()
        ]

    rows = [
        row
        for source_rows in map_concurrently(spark, ingest_source, REPLICATED_SOURCES)
        for row in source_rows
    ]
    return spark.createDataFrame(rows, _VALIDATION_RESULTS_SCHEMA)


def _digest(parts: Sequence[ParquetFileMetadata]) -> str:
    return hashlib.sha256(repr(sorted(parts)).encode()).hexdigest()


def _check_load_schemas(
    spark: SparkSession,
    source: str,
    pending_loads: dict[str, list[ParquetFileMetadata]],
) -> list[_Load]:
    """Detect schema drift in each load, reading only one file per distinct Parquet schema."""
    sample_paths = {
        part.schema: part.path for parts in pending_loads.values() for part in parts
    }
    drift_by_schema = {
        schema: detect_schema_drift(source, spark.read.parquet(path).dtypes)
        for schema, path in sample_paths.items()
    }
    return [
        _Load(name, parts, Drift.of_all(drift_by_schema[part.schema] for part in parts))
        for name, parts in pending_loads.items()
    ]


def _quarantine_loads(spark: SparkSession, loads: Sequence[_Load], folder: str) -> None:
    """Copy raw rows to quarantine, one table per Parquet schema, tagged with invalid columns."""
    files_by_schema = defaultdict(list)
    for load in loads:
        for part in load.parts:
            errors = (load.name, load.drift.missing, load.drift.mistyped)
            files_by_schema[part.schema].append((part.path, errors))
    map_concurrently(
        spark, partial(_copy_files, spark, folder), files_by_schema.values()
    )


def _copy_files(spark: SparkSession, folder: str, marked: list[tuple]) -> None:
    errors_ddl = (
        "_held struct<load: string, missing: array<string>, mistyped: array<string>>"
    )
    errors_df = spark.createDataFrame(marked, f"_file string, {errors_ddl}")
    # Spark reports file paths as URIs, where "+" is literal. Escape it so it isn't decoded as a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    df = spark.read.parquet(*(path for path, _ in marked)).withColumn("_file", path)
    df.join(errors_df, "_file", "left").write.parquet(f"{folder}/{uuid4().hex}")
