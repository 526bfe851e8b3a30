"""Join helpers compatible with skew join optimization in adaptive query execution (AQE).

Spark splits a skewed join partition only if both sides come directly from a shuffle, and never in
a full outer join. These joins use no broadcast hints: Spark broadcasts a side when its statistics
show that it is small, and shuffles it otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column

JoinKeys = Sequence[str] | Mapping[str, ColumnOrName]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `table` to `rows` and drop the table's join key columns.

    `on` is either a list of join keys present on both sides, or a mapping from each key column of
    `table` to the matching column or expression of `rows`.

    Keys are always compared with null-safe equality. This partitions the data differently from an
    upstream or downstream aggregation on the same key, so the join gets its own shuffles and AQE
    can split skewed partitions, which it cannot do when the join shares a stage with the
    aggregation. If neither side can be skewed, a plain `join` avoids the extra shuffles.
    """
    keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {name: f"_lookup_{name}" for name in keys}
    conditions = [
        as_column(value).eqNullSafe(F.col(aliases[name]))
        for name, value in keys.items()
    ]
    if not nulls_match:
        conditions += [F.isnotnull(name) for name in aliases.values()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    rows: DataFrame, keys: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in `keys`."""
    return lookup(rows, keys.select(*on).distinct(), on, "left_semi", nulls_match)


def anti_join(
    rows: DataFrame, keys: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in `keys`."""
    return lookup(rows, keys.select(*on).distinct(), on, "left_anti", nulls_match)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Build a full outer join from an inner join and two anti joins, so AQE can handle skew.

    The two sides must not share any column names. Null keys never match.
    """
    right_with_key = right.withColumn("_key", F.col(right_key))
    return union_by_name(
        [
            lookup(left, right_with_key, {"_key": left_key}, "inner"),
            anti_join(left, right, {right_key: left_key}),
            anti_join(right, left, {left_key: right_key}),
        ]
    )
