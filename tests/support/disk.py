"""Inspect the tables that jobs materialize in the session's checkpoint directory."""

from pathlib import Path

from pyspark.sql import SparkSession


def list_materialized_tables(spark: SparkSession) -> set[Path]:
    """Return the directories of all materialized tables."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {marker.parent for marker in checkpoint_dir.glob("*/*/_SUCCESS")}
