"""Tests for join helpers and the query plan properties that matter at scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.tables import frame
from tillbook import Models
from tillbook.operators.joins import full_outer_join, semi_join, anti_join, lookup
from tillbook.operators.skew import tiled_join


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_null_safe_matching_is_opt_in(spark):
    left = frame(spark, "key string", [("a",), ("",), (None,)])
    right = frame(spark, "key string, value int", [("a", 1), ("a", 2), (None, 3)])
    assert_rows(
        lookup(left, right, ["key"]), [("a", 1), ("a", 2), ("", None), (None, None)]
    )
    assert_rows(semi_join(left, right, ["key"], nulls_match=True), [("a",), (None,)])
    assert_rows(anti_join(left, right, ["key"]), [("",), (None,)])


def test_full_outer_join_matches_spark_builtin(spark):
    left = frame(spark, "a string, x int", [("k", 1), ("k", 1), ("l", 2), (None, 3)])
    right = frame(spark, "b string, y int", [("k", 4), ("k", 5), ("r", 6), (None, 7)])
    assert_rows(
        full_outer_join(left, right, "a", "b"),
        left.join(right, left.a == right.b, "full"),
    )


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, final_plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    key = F.when(F.col("id") % 5 > 0, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.nullif(key, F.lit("0"))
    )
    counts = df.groupBy("key").count()
    joined = (
        lookup(df, counts, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") / F.col("count")))
    )
    assert "skew=true" in final_plan(joined)


def test_ledger_plan_pushes_down_filters_and_avoids_shuffle(
    spark, data_dir, configure, final_plan
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = final_plan(Models.open(spark, data_dir / "sf0.001").detailed_entries)
    assert "Not(StringStartsWith(merchantid,xx))" in plan
    assert "loadedat" not in plan
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 0)


def test_payment_fact_joins_fx_rates_once(spark, data_dir, configure, final_plan):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = final_plan(Models.open(spark, data_dir / "sf0.001").payment_fact)
    assert plan.count("StringStartsWith(merchantid,PM-00CR)") == 2
    assert plan.count("fx_rates.parquet") == 1


def test_plan_does_not_shuffle_movements_by_merchant(spark, data_dir, capsys):
    Models.open(spark, data_dir / "sf0.001").transaction_revenue.explain()
    assert "hashpartitioning(coalesce(merchantid" not in capsys.readouterr().out


def test_entries_without_merchant_key_do_not_skew_shuffle(
    spark, data_dir, crowding, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = Models.open(spark, data_dir / "sf0.01").detailed_entries
    counts = entries.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("merchantname")
    )
    partition_sizes = [row[1] for row in counts.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_revenue_fact_does_not_force_broadcast(spark, data_dir, configure, final_plan):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in final_plan(
        Models.open(spark, data_dir / "sf0.001").revenue_fact
    )


def test_tiled_join_emits_each_pair_once_and_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(400).selectExpr("id div 399 AS key", f"id AS {side}")
        for side in "ab"
    )
    pairs = tiled_join(left, right, ["key"], tile=20)
    partition_sizes = [
        row[1] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs.distinct().count() == 399**2 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 4
