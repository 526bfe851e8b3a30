"""Approximate distinct counts and heavy hitters for paying wallets."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present
from tillbook.functions.times import month_of
from tillbook.operators.joins import union_by_name
from tillbook.operators.wallets import filter_deposits, explode_paying_wallets
from tillbook.settings import DEFAULTS, Settings
from tillbook.sketches.lanes import with_partition_salt
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import resolve_output_folder

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of about 1.1%.
_REGISTER_BITS = 13


def wallet_summaries(deposits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (`summary`) of paying wallets per merchant and month."""
    valid_deposits = deposits.where(all_present("merchantid", "createdat"))
    # Hash addresses first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("wallet"), _REGISTER_BITS)
    return (
        explode_paying_wallets(
            valid_deposits, "merchantid", month_of("createdat").alias("month")
        )
        .groupBy("merchantid", "month")
        .agg(sketch.alias("summary"))
    )


def estimate_distinct_wallets(sketches: DataFrame) -> DataFrame:
    """Estimate distinct wallets per merchant and month, per merchant, per month and overall."""

    def merge_sketches(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.hll_union_agg("summary").alias("summary"))

    monthly_sketches = merge_sketches(sketches, "month")
    sketches_by_grain = {
        "merchant_month": sketches,
        "merchant": merge_sketches(sketches, "merchantid"),
        "month": monthly_sketches,
        "all": merge_sketches(monthly_sketches),
    }
    return (
        union_by_name(
            df.withColumn("grain", F.lit(grain))
            for grain, df in sketches_by_grain.items()
        )
        .select(
            "grain",
            "merchantid",
            "month",
            F.hll_sketch_estimate("summary").alias("wallets"),
        )
        .where(F.col("wallets") > 0)
    )


def find_frequent_wallets(deposits: DataFrame, share: float) -> DataFrame:
    """Return every wallet with at least `share` of all transfers, and none below `share / 2`.

    The frequent-items sketch is sized so that the frequency error is at most `share / 4`. The
    filter threshold is the midpoint of the two bounds.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", "wallet", F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
    )
    top_wallets = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    # Group by a constant so that empty input returns no rows instead of merging zero sketches.
    return (
        with_partition_salt(explode_paying_wallets(deposits))
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(F.lit("all"))
        .agg(top_wallets.alias("leaders"), F.sum("total").alias("total"))
        .select("total", F.inline("leaders").alias("wallet", "transfers"))
        .where(F.col("transfers") >= 0.75 * share * F.col("total"))
        .drop("total")
    )


def approx_distinct_wallets(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish `wallet_summaries` and use it to estimate distinct wallets at four grains."""
    sources = Sources(spark, source_dir).check(["chain_transactions"])
    deposits = filter_deposits(sources.chain_transactions, settings)
    table = PublishedTable(
        spark, f"{resolve_output_folder(spark, target_dir)}/wallet_summaries"
    )
    return estimate_distinct_wallets(table.publish(wallet_summaries(deposits)).read())


def approx_frequent_wallets(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    share: float = 0.002,
) -> DataFrame:
    """Find wallets, such as exchanges, that fund a large share of all incoming transfers."""
    deposits = filter_deposits(Sources(spark, source_dir).chain_transactions, settings)
    return find_frequent_wallets(deposits, share)
