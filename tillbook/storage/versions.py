"""Versioned manifests under `<path>/versions`. The latest one defines the current state."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tillbook.storage import files


def get_latest_version(spark: SparkSession, path: str) -> int:
    """Return the latest manifest version, or 0 if none exists.

    Versions are contiguous, so a binary search avoids listing a streaming table's long history.
    """
    low, high = 0, 1
    while files.exists(spark, _manifest_path(path, high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        if files.exists(spark, _manifest_path(path, mid)):
            low = mid
        else:
            high = mid
    return low


def read_manifest(
    spark: SparkSession, path: str, version: int | None = None
) -> dict[str, Any]:
    """Read the given manifest version, defaulting to the latest (empty if there are no commits)."""
    version = version or get_latest_version(spark, path)
    return (
        json.loads(files.read_text(spark, _manifest_path(path, version)))
        if version
        else {}
    )


def commit_manifest(
    spark: SparkSession, path: str, version: int, manifest: dict[str, Any]
) -> None:
    """Commit the manifest. Fails if another writer has already committed this version."""
    files.create_text(spark, _manifest_path(path, version), json.dumps(manifest))


def _manifest_path(path: str, version: int) -> str:
    return f"{path}/versions/{version:010d}.json"
