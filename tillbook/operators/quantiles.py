"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` buffer all distinct values of a group in one task's memory. Here
`rank_values` uses a distributed sort, and the aggregates below select values by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.operators.ordered import Frame, Running, with_running_aggregates


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one ranked row per group and distinct value, ready to be aggregated by `keys`.

    `ties` is the number of rows with the value, `last_rank` is their highest rank, and `ranked` is
    the number of ranked rows in the group. Nulls are not ranked. `extra_aggs` are additional
    aggregates over the tied rows.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("ties"), *extra_aggs
    )
    non_null_count = F.when(F.isnotnull(value_col), F.col("ties"))
    return with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        last_rank=Running(F.sum, non_null_count),
        ranked=Running(F.sum, non_null_count, Frame.WHOLE),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile.

    This is the smallest value greater than or equal to at least `percent` percent of the values.
    """
    return _first_where(
        value_col, F.col("last_rank") * 100 >= F.col("ranked") * percent
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    upper_median = _first_where(value_col, F.col("last_rank") * 2 > F.col("ranked"))
    return (percentile(value_col, 50) + upper_median) / 2


def count_where(condition: Column) -> Column:
    """Return an aggregate that counts the original rows whose value satisfies the condition."""
    return total(F.when(condition, F.col("ties")))


def _first_where(value_col: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_col)))
