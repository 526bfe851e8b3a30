"""Distribute this package to executors for jobs whose tasks run its Python code."""

import io
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tillbook.storage import files
from tillbook.storage.workspace import make_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "tillbook-tasks.zip"
_DISTRIBUTION_LOCK = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed.

    This is a no-op when running from an archive, which `spark-submit` has already distributed.
    """
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            path = f"{make_scratch_folder(spark)}/{_ARCHIVE_NAME}"
            files.create_file_atomically(spark, path, _build_package_archive())
            sc.addPyFile(path)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
