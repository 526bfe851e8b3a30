"""Fuzzy join that finds all string pairs within edit distance 2, without a cross join.

When a string is split into segments, two edits affect at most two of them. Each reference string
is therefore indexed by blocking keys built by omitting any two segments, and each query string
probes the same keys for every length and offset that two edits allow. A key covers most of the
string, which keeps the candidate set small, and the number of keys per string does not depend on
its length.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
_NUM_SEGMENTS = 8


def find_fuzzy_matches(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return distinct (`typed`, `known`, `distance`) matches within two edits.

    Both inputs must have a single column.
    """
    # Each edit changes the length by -1, 0 or 1.
    probes = _build_blocking_keys(
        queries, "typed", list(product((-1, 0, 1), repeat=MAX_EDITS))
    )
    index = _build_blocking_keys(references, "known", [(0, 0)])
    return (
        probes.join(index, "remainder")
        .select(
            "typed",
            "known",
            F.levenshtein("typed", "known", MAX_EDITS).alias("distance"),
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _build_blocking_keys(
    df: DataFrame, column_name: str, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Build each string's blocking keys, given the length changes of the two omitted segments."""
    text = F.col(column_name)
    first_omitted = F.col("pieces")[0]
    second_omitted = F.col("pieces")[1]
    first_delta = F.col("growth")[0]
    total_delta = F.col("growth")[0] + F.col("growth")[1]
    original_length = F.length(text) - total_delta

    def slice_segments(
        start_segment: Column, end_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            (segment * original_length / _NUM_SEGMENTS).cast("int")
            for segment in (start_segment, end_segment)
        )
        return text.substr(start + offset + 1, end - start)

    blocking_key = F.xxhash64(
        original_length,
        "pieces",
        slice_segments(F.lit(0), first_omitted, F.lit(0)),
        slice_segments(first_omitted + 1, second_omitted, first_delta),
        slice_segments(second_omitted + 1, F.lit(_NUM_SEGMENTS), total_delta),
    )
    return (
        df.toDF(column_name)
        .dropna()
        .distinct()
        .withColumn(
            "pieces",
            _explode_pairs(list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))),
        )
        .withColumn("growth", _explode_pairs(length_deltas))
        .select(column_name, blocking_key.alias("remainder"))
    )


def _explode_pairs(pairs: list[tuple[int, ...]]) -> Column:
    return F.explode(F.expr(f"array({', '.join(f'array{pair}' for pair in pairs)})"))
