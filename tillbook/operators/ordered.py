"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes a whole group in one task, and one merchant, account or currency can
hold a third of all rows. `with_running_aggregates` instead range-partitions skewed groups into
blocks of similar size, regardless of how their rows are distributed over time, and gives each block
the partial aggregates of the rest of its group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.operators.joins import union_by_name
from tillbook.operators.skew import find_skewed_keys, split_by_skew
from tillbook.storage.workspace import materialize

# Sort order within a block: the summary row for preceding blocks, the block's own rows, then the
# summary row for following blocks.
_EARLIER, _OWN, _LATER = -1, 0, 1


class Frame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    THROUGH = "earlier rows and the row itself"
    BEFORE = "earlier rows"
    ONWARD = "the row itself and later rows"
    AFTER = "later rows"
    WHOLE = "all rows"


@dataclass(frozen=True)
class Running:
    """An aggregate specification for `with_running_aggregates`.

    Attributes:
        combine: An aggregate that can merge its own partial results: `F.sum`, `F.min` or `F.max`.
        value: The column or expression to aggregate; nulls are ignored.
        frame: The window frame to aggregate over.
    """

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    frame: Frame = Frame.THROUGH


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Running
) -> DataFrame:
    """Add one column per aggregate, as if over a window partitioned by `keys`, sorted by `order`.

    `order` must uniquely identify rows within a group; nulls sort first. Null is a valid key, and
    with no keys all rows form one group. The input is eagerly evaluated and materialized.
    """
    input_cols = {name: as_column(agg.value) for name, agg in aggs.items()}
    if not keys:
        keys, input_cols["_group"] = ["_group"], F.lit(0)
    df = materialize(df.withColumns(input_cols)).withColumn("_side", F.lit(_OWN))
    skewed_keys = find_skewed_keys(df.select(*keys))
    if skewed_keys is None:
        parts = [df.withColumn("_block", F.lit(0))]
    else:
        unskewed, skewed = split_by_skew(df, skewed_keys, keys)
        parts = [
            unskewed.withColumn("_block", F.lit(0)),
            *_partition_into_blocks(skewed, keys, order, aggs),
        ]

    block_window = Window.partitionBy(*keys, "_block")
    result_cols = {
        name: agg.combine(name).over(
            _build_window_spec(block_window, ["_side", *order], agg.frame)
        )
        for name, agg in aggs.items()
    }
    result = union_by_name(parts).withColumns(result_cols).where(F.col("_side") == _OWN)
    return result.drop("_group", "_block", "_side")


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: dict[str, Running]
) -> list[DataFrame]:
    """Return the rows tagged with `_block`, and each block's summaries of the other blocks.

    Range boundaries are sampled, so the blocks are materialized to keep both reads consistent.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    return [blocks, _summarize_other_blocks(blocks, keys, aggs)]


def _summarize_other_blocks(
    blocks: DataFrame, keys: Sequence[str], aggs: dict[str, Running]
) -> DataFrame:
    """Return up to two summary rows per block, for the preceding and following blocks in its group.

    These windows process one row per block, so they stay small regardless of group size.
    """
    block_totals = blocks.groupBy(*keys, "_block").agg(
        *[agg.combine(name).alias(name) for name, agg in aggs.items()]
    )
    summaries = []
    for side, frame in ((_EARLIER, Frame.BEFORE), (_LATER, Frame.AFTER)):
        window = _build_window_spec(Window.partitionBy(*keys), ["_block"], frame)
        agg_cols = [
            agg.combine(name).over(window).alias(name) for name, agg in aggs.items()
        ]
        has_blocks = F.count("_block").over(window) > 0
        summaries.append(F.struct(F.when(has_blocks, side).alias("_side"), *agg_cols))
    return (
        block_totals.select(*keys, "_block", F.array(*summaries).alias("_sides"))
        .select(*keys, "_block", F.inline("_sides"))
        .where(F.col("_side").isNotNull())
    )


def _build_window_spec(
    window: WindowSpec, order: Sequence[str], frame: Frame
) -> WindowSpec:
    """Apply the ordering and frame to a window.

    Forward-looking frames reverse the sort order, as Spark's native ones take quadratic time.
    """
    if frame is Frame.WHOLE:
        return window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    direction = F.desc if frame in (Frame.ONWARD, Frame.AFTER) else F.asc
    frame_end = -1 if frame in (Frame.BEFORE, Frame.AFTER) else Window.currentRow
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
