"""Detect skewed keys, which have too many rows for one task, so only they take a costlier path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import JoinKeys, lookup
from tillbook.storage.workspace import materialize

# Session config for the maximum number of rows a key may have before it is considered skewed.
MAX_GROUP_ROWS_SETTING = "spark.tillbook.maxGroupRows"
_MAX_GROUP_ROWS = 20_000
_SAMPLE_ROWS_AT_THRESHOLD = 100


def find_skewed_keys(keys: DataFrame) -> DataFrame | None:
    """Return the distinct keys that exceed the skew threshold, or None if there are none.

    Counts are estimated from a small sample, so callers must produce the same result whether or
    not a key is flagged.
    """
    threshold = int(
        keys.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    skewed_keys = materialize(
        keys.sample(fraction=fraction, seed=0)
        .groupBy(*keys.columns)
        .agg(F.count("*").alias("_sampled"))
        .where(F.col("_sampled") > threshold * fraction)
        .drop("_sampled")
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def split_by_skew(
    df: DataFrame, skewed_keys: DataFrame, on: JoinKeys
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (non-skewed, skewed) rows by key. Null keys can also be skewed."""
    return (
        lookup(df, skewed_keys, on, "left_anti", nulls_match=True),
        lookup(df, skewed_keys, on, "left_semi", nulls_match=True),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], tile: int = 1000
) -> DataFrame:
    """Perform a salted inner join for keys that can be skewed on both sides.

    Each key's cross product is split into tiles of about `tile` rows per side, which are
    distributed across all partitions. Adaptive query execution would not do this, because it
    detects skew from input sizes.
    """
    tile_counts = [
        df.groupBy(*join_keys).agg(F.ceil(F.count("*") / tile).alias(name))
        for df, name in ((left, "_left"), (right, "_right"))
    ]
    tile_grid = materialize(tile_counts[0].join(tile_counts[1], join_keys))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*join_keys, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            lookup(df, tile_grid, join_keys, "inner")
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .repartition(num_partitions, *salted_keys)
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")
