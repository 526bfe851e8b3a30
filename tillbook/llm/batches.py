"""Apply NumPy and Arrow functions to one DataFrame column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.storage.shipping import distribute_package

Batches = Iterable[pa.RecordBatch]

SLICE_SIZE = 2 << 20
_ROW_OVERHEAD = 64
_STRIPE_CELLS = 4096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to executors and cap the Arrow batch size unless already configured.

    A batch can otherwise reach 64 MB, and an executor holds several copies of it off-heap.
    The setting is not restored, because Spark reads it lazily at execution time.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_SIZE))


def named(name: str) -> Column:
    """Return the column with this exact name, quoted to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(names: Sequence[str], result_names: Iterable[str]) -> list[str]:
    """Return distinct passthrough column names, excluding result names (case-insensitive)."""
    reserved_names = {name.lower() for name in result_names}
    return [name for name in dict.fromkeys(names) if name.lower() not in reserved_names]


def slices(
    batches: Batches, column: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `slice_size` bytes or list elements.

    Python workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        cumulative_sizes = np.cumsum(
            lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
        )
        starts = np.flatnonzero(np.diff(cumulative_sizes // slice_size, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_column_batches(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    result_ddl: str,
    passthrough_columns: Sequence[str],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `compute` to `column`, returning the passthrough columns and those in `result_ddl`.

    `compute` takes one slice of values and returns one array per result column. No shuffle occurs.
    """
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    retained_columns = carried(passthrough_columns, result_schema.names)
    projected_df = df.select(*map(named, dict.fromkeys([*retained_columns, column])))
    output_schema = StructType(
        [*projected_df.schema[: len(retained_columns)], *result_schema]
    )
    arrow_types = to_arrow_schema(result_schema).types
    # `mapInArrow` does not support column names that contain dots.
    aliases = {name: f"column_{i}" for i, name in enumerate(projected_df.columns)}
    input_column = aliases[column]

    def map_partition(batches: Batches) -> Batches:
        for batch in slices(batches, input_column, slice_size):
            result_arrays = [
                pa.array(*pair)
                for pair in zip(compute(batch[input_column]), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[: len(retained_columns)], *result_arrays],
                output_schema.names,
            )

    return projected_df.toDF(*aliases.values()).mapInArrow(map_partition, output_schema)


def aggregate_counters(
    df: DataFrame,
    column: str,
    update: Callable[[np.ndarray, pa.Array], None],
    num_counters: int,
) -> np.ndarray:
    """Aggregate `column` into an array of counters by calling `update(counters, values)` per slice.

    Each task builds a local array. The arrays are summed in fixed-size stripes on the executors,
    so only one array is collected to the driver.
    """
    prepare_workers(df.sparkSession)
    schema = "start long, counts binary"

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> Batches:
        if stripes:
            counts = [stripe.tobytes() for stripe in stripes.values()]
            yield pa.record_batch({"start": list(stripes), "counts": counts})

    def aggregate_partition(batches: Batches) -> Batches:
        counters = np.zeros(num_counters, np.int64)
        for batch in slices(batches, column):
            update(counters, batch[column])
        stripes = {
            offset: counters[offset : offset + _STRIPE_CELLS]
            for offset in range(0, num_counters, _STRIPE_CELLS)
        }
        return serialize_stripes(
            {offset: stripe for offset, stripe in stripes.items() if stripe.any()}
        )

    def merge_stripes(batches: Batches) -> Batches:
        stripes: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                stripes[offset] = stripes.get(offset, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        return serialize_stripes(stripes)

    partial_counts = df.select(named(column)).mapInArrow(aggregate_partition, schema)
    totals = np.zeros(num_counters, np.int64)
    for start, counts in (
        partial_counts.repartition("start").mapInArrow(merge_stripes, schema).collect()
    ):
        totals[start : start + _STRIPE_CELLS] = np.frombuffer(counts, np.int64)
    return totals
