"""Test running aggregates and exact quantiles against plain Python, with and without skew."""

import math
import random
import statistics

from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.tables import frame
from tillbook.operators.ordered import Frame, Running, with_running_aggregates
from tillbook.operators.quantiles import median, percentile, rank_values

SCHEMA = "key string, position int, value int"
FRAME_PREDICATES = {
    Frame.THROUGH: lambda other, current: other <= current,
    Frame.BEFORE: lambda other, current: other < current,
    Frame.ONWARD: lambda other, current: other >= current,
    Frame.AFTER: lambda other, current: other > current,
    Frame.WHOLE: lambda other, current: True,
}


def skewed_rows(size: int = 300) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 15 + [f"k{n}" for n in range(45)]
    values = [None] * 10 + list(range(-10, 30))
    return [
        (rng.choice(keys), n, rng.choice(values)) for n in rng.sample(range(size), size)
    ]


def test_running_aggregates_match_python_for_all_window_frames(spark, crowding):
    rows = skewed_rows()
    cases = [
        (agg_func, window_frame)
        for agg_func in (sum, min, max)
        for window_frame in Frame
    ]
    aggregates = {
        f"figure_{n}": Running(getattr(F, agg_func.__name__), "value", window_frame)
        for n, (agg_func, window_frame) in enumerate(cases)
    }

    def expected(key, position, agg_func, window_frame):
        values = [
            v
            for k, p, v in rows
            if k == key and FRAME_PREDICATES[window_frame](p, position)
        ]
        values = [value for value in values if value is not None]
        return agg_func(values) if values else None

    assert_rows(
        with_running_aggregates(
            frame(spark, SCHEMA, rows), ["key"], ["position"], **aggregates
        ),
        [(*row, *[expected(*row[:2], *case) for case in cases]) for row in rows],
    )


def test_skewed_group_is_split_across_partitions(spark, crowding):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    for keys in (["key"], []):
        ranked_df = with_running_aggregates(
            df, keys, ["id"], rank=Running(F.sum, F.lit(1))
        )
        counts_df = ranked_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr("rank = id + 1"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
        assert sum(partition_sizes) == 4000
        assert max(partition_sizes) < 2000


def test_empty_input_returns_empty_result(spark):
    for keys in (["key"], []):
        df = frame(spark, SCHEMA, [])
        assert with_running_aggregates(
            df, keys, ["position"], total=Running(F.sum, "value")
        ).isEmpty()


def test_quantiles_are_exact(spark, crowding):
    rows, percents = skewed_rows(), (1, 50, 90, 100)
    result_df = (
        rank_values(frame(spark, SCHEMA, rows), ["key"], "value")
        .groupBy("key")
        .agg(median("value"), *[percentile("value", percent) for percent in percents])
    )

    def expected(key):
        values = sorted(value for k, _, value in rows if k == key and value is not None)
        if not values:
            return (key, *[None] * 5)
        percentiles = [
            values[math.ceil(percent * len(values) / 100) - 1] for percent in percents
        ]
        return (key, float(statistics.median(values)), *percentiles)

    assert_rows(result_df, map(expected, {row[0] for row in rows}))
