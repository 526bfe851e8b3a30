"""Salting for two-stage sketch aggregation.

Every scan task emits one sketch per group. With hundreds of thousands of tasks and few groups, a
single task would have to merge them all, so they are first merged within salt buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 512


def with_partition_salt(df: DataFrame) -> DataFrame:
    """Add a `lane` salt, constant per partition so each task still emits one sketch per group."""
    return df.withColumn("lane", F.spark_partition_id() % _NUM_SALT_BUCKETS)
