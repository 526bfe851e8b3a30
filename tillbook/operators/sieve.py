"""Bloom filter joins between a large table and materialized keys that match only part of it.

Once the keys are too large to broadcast, a plain join shuffles the whole table. Here they are added
to a Bloom filter of bounded size, and only the rows that pass it are shuffled. There are no false
negatives. Tens of millions of keys saturate the filter, which hurts speed but not correctness.
"""

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column, is_true
from tillbook.operators.joins import JoinKeys, semi_join, lookup, union_by_name
from tillbook.storage import files

# Session config for the maximum stored size, in bytes, of keys joined without a Bloom filter.
MAX_PLAIN_KEY_BYTES_SETTING = "spark.tillbook.maxPlainKeyBytes"
_MAX_PLAIN_KEY_BYTES = 256 << 10

# The low bits of a key's hash select a 64-bit slot; the high bits select four bits within it.
_SLOTS = 1 << 20
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


def should_use_bloom_filter(spark: SparkSession, key_bytes: int) -> bool:
    """Check whether the stored size of the keys exceeds the threshold for a plain join."""
    return key_bytes > int(
        spark.conf.get(MAX_PLAIN_KEY_BYTES_SETTING, str(_MAX_PLAIN_KEY_BYTES))
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter rows by the materialized `keys` without shuffling them. False positives may remain."""
    return (
        _split_by_bloom_filter(rows, keys, on)[0]
        if _is_large(keys)
        else semi_join(rows, keys, on)
    )


def bloom_filtered_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left or inner `lookup` on a materialized table, using a Bloom filter if it is large."""
    lookup_fn = sieved_lookup if _is_large(table) else lookup
    return lookup_fn(rows, table, on, how, nulls_match)


def sieved_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left or inner `lookup` that shuffles only the rows that pass a Bloom filter.

    `table` is scanned twice, as is `rows` in a left join.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    candidates, unmatched = _split_by_bloom_filter(rows, table, on)
    joined = lookup(candidates, table.hint("shuffle_hash"), on, how, nulls_match)
    return union_by_name([joined, unmatched]) if how == "left" else joined


def _is_large(table: DataFrame) -> bool:
    spark = table.sparkSession
    folders = {path.rpartition("/")[0] for path in table.inputFiles()}
    size_bytes = sum(
        files.get_folder_size(spark, unquote(folder)) for folder in folders
    )
    return should_use_bloom_filter(spark, size_bytes)


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: JoinKeys
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for `keys`. Null is a valid key."""
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    slot, mask = _bloom_slot_and_mask(F.xxhash64(*join_keys))
    slots = keys.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))

    probe_keys = [
        as_column(join_keys[name]).try_cast(keys.schema[name].dataType)
        for name in join_keys
    ]
    slot, mask = _bloom_slot_and_mask(F.xxhash64(*probe_keys))
    probed = rows.join(F.broadcast(slots), slot == F.col("_slot"), "left")
    may_match = is_true(F.col("_bits").bitwiseAND(mask) == mask)
    return probed.where(may_match).drop(*slots.columns), probed.where(~may_match).drop(
        *slots.columns
    )


def _bloom_slot_and_mask(key_hash: Column) -> tuple[Column, Column]:
    def make_bit_mask(shift: int) -> Column:
        bit_index = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(make_bit_mask, _BLOOM_HASH_SHIFTS)
    )
    return key_hash.bitwiseAND(_SLOTS - 1), mask
