"""Manage intermediate results for jobs that shuffle a whole corpus more than once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.session import with_defaults
from tillbook.storage.workspace import materialize, materialize_steps

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, clean up its shuffle files and read it back.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step job
    would need disk space for all of its corpus shuffles at once.
    """
    with with_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def settle_steps(pipeline: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of `pipeline(*args)` and clean up its intermediate tables."""
    return materialize_steps(lambda: pipeline(*args), settle)


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the smaller side of a corpus join.

    Use this when that side also grows with the corpus. It is hashed per partition, which avoids
    both broadcasting it and sorting the document text.
    """
    return rows.hint("shuffle_hash")
