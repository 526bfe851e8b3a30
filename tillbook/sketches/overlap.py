"""Set-similarity join that finds merchants with overlapping paying wallets.

An exchange wallet pays nearly every merchant, so a naive self-join on wallet is effectively a cross
join. Prefix filtering avoids this without false negatives: with each merchant's wallets sorted by
ascending frequency, a similar pair must share a wallet early enough that both merchants have enough
wallets remaining to reach the required overlap. Frequent wallets sort last and are mostly pruned.
For the rest, the join only matches merchants of similar size and is spread across many tasks.
Candidate pairs are scored with theta sketches, so the cost does not grow with wallet count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.ordered import Frame, Running, with_running_aggregates
from tillbook.operators.skew import tiled_join
from tillbook.operators.wallets import filter_deposits, explode_paying_wallets
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize

# The theta sketch is exact up to 2^14 wallets. Above that, the similarity error is about 0.004.
_SKETCH_BITS = 14
_FLOAT_TOLERANCE = 1e-9


def find_similar_merchants(
    deposits: DataFrame, threshold: float, min_wallets: int
) -> DataFrame:
    """Return merchant pairs whose wallet sets have a Jaccard similarity of at least `threshold`."""
    merchant_deposits = deposits.where(F.col("merchantid").isNotNull())
    merchant_wallets = materialize(
        explode_paying_wallets(merchant_deposits, "merchantid").distinct()
    )
    wallet_stats = materialize(
        merchant_wallets.groupBy("merchantid")
        .agg(
            F.count("*").alias("wallets"),
            F.theta_sketch_agg(F.xxhash64("wallet"), _SKETCH_BITS).alias("sketch"),
        )
        .where(F.col("wallets") >= min_wallets)
    )
    pairs = _find_candidate_pairs(
        merchant_wallets, wallet_stats.drop("sketch"), threshold, min_wallets
    )
    for side in "ab":
        sketches = wallet_stats.select("merchantid", F.col("sketch").alias(side))
        pairs = lookup(pairs, sketches, {"merchantid": f"merchant_{side}"}, "inner")

    size_a = F.col("wallets_a")
    size_b = F.col("wallets_b")
    overlap = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), size_a, size_b
    )
    return (
        pairs.withColumn("similarity", overlap / (size_a + size_b - overlap))
        .where(F.col("similarity") >= threshold)
        .drop("a", "b")
    )


def approx_merchant_overlap(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    threshold: float = 0.25,
    min_wallets: int = 3,
) -> DataFrame:
    """Find merchant pairs with similar paying wallets, which may belong to the same client."""
    deposits = filter_deposits(Sources(spark, source_dir).chain_transactions, settings)
    return find_similar_merchants(deposits, threshold, min_wallets)


def _find_candidate_pairs(
    merchant_wallets: DataFrame,
    wallet_counts: DataFrame,
    threshold: float,
    min_wallets: int,
) -> DataFrame:
    def required_overlap(size: Column, other_size: Column) -> Column:
        return (
            threshold / (1 + threshold) * (size + other_size) * (1 - _FLOAT_TOLERANCE)
        )

    shared_wallets = (
        merchant_wallets.groupBy("wallet").count().where(F.col("count") > 1)
    )
    ranked_wallets = with_running_aggregates(
        lookup(merchant_wallets, shared_wallets, ["wallet"], "inner"),
        ["merchantid"],
        ["count", "wallet"],
        left=Running(F.sum, F.lit(1), Frame.ONWARD),
    )
    size = F.col("wallets")
    min_candidate_size = F.greatest(threshold * size, F.lit(min_wallets))
    prefixes = materialize(
        lookup(ranked_wallets, wallet_counts, ["merchantid"], "inner")
        .where(F.col("left") >= required_overlap(size, min_candidate_size))
        .select("wallet", "merchantid", "wallets", "left")
    )
    a, b = (
        prefixes.toDF("wallet", f"merchant_{s}", f"wallets_{s}", f"left_{s}")
        for s in "ab"
    )
    size_a = F.col("wallets_a")
    size_b = F.col("wallets_b")
    candidate_bands = F.sequence(
        _size_band(size_a * threshold), _size_band(size_a / threshold)
    )
    a = a.withColumn("band", F.explode(candidate_bands))
    b = b.withColumn("band", _size_band(size_b))
    can_meet_threshold = F.least("left_a", "left_b") >= required_overlap(size_a, size_b)
    return (
        tiled_join(a, b, ["wallet", "band"])
        .where((F.col("merchant_a") < F.col("merchant_b")) & can_meet_threshold)
        .select("merchant_a", "merchant_b", "wallets_a", "wallets_b")
        .distinct()
    )


def _size_band(wallet_count: Column) -> Column:
    return F.length(F.bin(F.round(wallet_count).cast("bigint")))
