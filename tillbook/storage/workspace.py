"""Store intermediate data in the cluster's shared folder so that it survives executor loss."""

import tempfile
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import files

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders materialized so far within the innermost `materialize_steps` call.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    A single-machine session that names none uses that machine's temporary folder. On a cluster
    the executors could not see such a folder, so there the setting is required.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder, to be deleted on application exit."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), "tillbook")


def resolve_output_folder(spark: SparkSession, target_dir: str | None) -> str:
    """Return `target_dir` if provided, otherwise a new scratch folder for a trial run."""
    return str(target_dir).rstrip("/") if target_dir else make_scratch_folder(spark)


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table, using Zstandard unless the session configures a codec.

    Spark's default, Snappy, compresses hexadecimal IDs and packed numbers poorly.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to the shared folder and read it back.

    This truncates the lineage and gives every later use the same rows. Unlike `checkpoint`, it also
    gives the planner accurate size statistics: the result is broadcast if and only if it is small,
    and size estimates do not compound across loop iterations.
    """
    spark = rows.sparkSession
    folder = make_scratch_folder(spark)
    _step_folders.get([]).append(folder)
    path = f"{folder}/{uuid4().hex}"
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_steps(
    build_fn: Callable[[], DataFrame],
    write_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Write the result of `build_fn` with `write_fn`, then delete its intermediate tables.

    Tables materialized by `build_fn` cannot be read afterwards. Tables created before the call or
    by other threads are unaffected.
    """
    folders: list[str] = []
    token = _step_folders.set(folders)
    try:
        df = build_fn()
    finally:
        _step_folders.reset(token)
    result = write_fn(df)
    for folder in folders:
        files.remove_temporary_folder(df.sparkSession, folder)
    return result
