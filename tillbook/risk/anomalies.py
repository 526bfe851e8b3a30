"""Detect payments whose size, hour, currency or payers are anomalous for their merchant.

Each feature is scored by its surprisal (negative log-likelihood) relative to the merchant's
average. The baseline is leave-one-out, so a payment cannot mask its own anomaly, and is smoothed
with a global prior to avoid false positives for merchants with little history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import log_size
from tillbook.functions.columns import or_zero
from tillbook.functions.statuses import is_incoming
from tillbook.functions.times import part_of_day
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import Running, with_running_aggregates
from tillbook.operators.rates import with_payment_value_gbp
from tillbook.operators.wallets import explode_paying_wallets
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.workspace import materialize

_CATEGORICAL_FEATURES = ("hour", "currency", "wallet")
FEATURES = ("size", *_CATEGORICAL_FEATURES)

# Weight of the global prior in each merchant's baseline, as a pseudocount of payments.
_PRIOR_PAYMENTS = 5
# Variance floor for log sizes: allows about 10% variation even for a fixed-price merchant.
_MIN_VARIANCE = 0.01


def extract_payment_features(
    valued_payments: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Extract `FEATURES` for each payment that has a merchant. Unknown features are null.

    `wallet` is "returning" if one of the paying wallets also paid another of the merchant's
    payments, and "new" if none did.
    """
    payments = valued_payments.where(F.col("merchantid").isNotNull())
    payers = explode_paying_wallets(
        transactions.where(is_incoming()), F.col("paymentid").alias("id")
    )
    payment_merchants = payments.select("id", "merchantid")
    payers = materialize(lookup(payers, payment_merchants, ["id"], "inner").distinct())
    wallet_payment_counts = payers.groupBy("merchantid", "wallet").count()
    wallet_feature = (
        lookup(payers, wallet_payment_counts, ["merchantid", "wallet"], "inner")
        .groupBy("id")
        .agg(F.when(F.max("count") > 1, "returning").otherwise("new").alias("wallet"))
    )
    return payments.join(wallet_feature, "id", "left").select(
        "id",
        "merchantid",
        "createdat",
        "value_gbp",
        log_size("value_gbp").alias("size"),
        F.when(F.col("createdat").isNotNull(), part_of_day("createdat")).alias("hour"),
        F.upper("sourcecurrency").alias("currency"),
        "wallet",
    )


def rank_by_anomaly_score(features: DataFrame) -> DataFrame:
    """Rank payments by total surprisal (`score`), with the top contributing feature as `reason`."""
    features = materialize(features)
    scored = _with_size_surprisal(features)
    surprisals = materialize(_compute_category_surprisal(features))
    for feature in _CATEGORICAL_FEATURES:
        surprisal_lookup = surprisals.where(F.col("trait") == feature).select(
            "merchantid",
            F.col("value").alias(feature),
            F.col("surprise").alias(f"{feature}_surprise"),
        )
        scored = lookup(scored, surprisal_lookup, ["merchantid", feature])

    feature_scores = {
        feature: F.greatest(f"{feature}_surprise", F.lit(0.0)) for feature in FEATURES
    }
    score = sum(feature_scores.values())
    top_feature = F.greatest(
        *[
            F.struct(expr.alias("part"), F.lit(name).alias("name"))
            for name, expr in feature_scores.items()
        ]
    )
    scored = scored.select(
        "id",
        "merchantid",
        "createdat",
        "currency",
        "value_gbp",
        *[
            expr.alias(f"{feature}_surprise")
            for feature, expr in feature_scores.items()
        ],
        score.alias("score"),
        F.when(score > 0, top_feature["name"]).alias("reason"),
        (-score).alias("order"),
    )
    return with_running_aggregates(
        scored, [], ["order", "id"], review_rank=Running(F.sum, F.lit(1))
    ).drop("order")


def unusual_payments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all payments for review by how far they deviate from their merchant's baseline."""
    models = Models.open(spark, source_dir, settings)
    valued_payments = with_payment_value_gbp(models.sources.payments, models.rates)
    return rank_by_anomaly_score(
        extract_payment_features(valued_payments, models.sources.chain_transactions)
    )


def _with_size_surprisal(features: DataFrame) -> DataFrame:
    """Add `size_surprise` as (z^2 - 1) / 2, assuming log sizes are normally distributed."""
    global_stats = features.agg(
        or_zero(F.avg("size")), or_zero(F.var_pop("size"))
    ).first()
    centred = F.col("size") - global_stats[0]
    moments = features.groupBy("merchantid").agg(
        F.count(centred).alias("n"),
        F.sum(centred).alias("sum"),
        F.sum(centred * centred).alias("squares"),
    )
    weight = F.col("n") - 1 + _PRIOR_PAYMENTS
    mean = (F.col("sum") - centred) / weight
    variance = (
        F.col("squares") - centred * centred + _PRIOR_PAYMENTS * global_stats[1]
    ) / weight - mean**2
    z_squared = (centred - mean) ** 2 / F.greatest(variance, F.lit(_MIN_VARIANCE))
    return lookup(features, materialize(moments), ["merchantid"]).select(
        *features.columns, ((z_squared - 1) / 2).alias("size_surprise")
    )


def _compute_category_surprisal(features: DataFrame) -> DataFrame:
    """Compute the relative surprisal of each observed categorical feature value per merchant."""
    counts = materialize(
        features.unpivot("merchantid", list(_CATEGORICAL_FEATURES), "trait", "value")
        .dropna()
        .groupBy("merchantid", "trait", "value")
        .count()
    )

    def join_aggregate(
        df: DataFrame, source: DataFrame, keys: list[str], agg: Column
    ) -> DataFrame:
        return lookup(df, source.groupBy(*keys).agg(agg), keys)

    count = F.col("count")
    merchant_keys = ["merchantid", "trait"]
    frequencies = counts
    for name, keys in (
        ("own", merchant_keys),
        ("with_value", ["trait", "value"]),
        ("all", ["trait"]),
    ):
        frequencies = join_aggregate(
            frequencies, counts, keys, F.sum(count).alias(name)
        )
    prior = _PRIOR_PAYMENTS * F.col("with_value") / F.col("all")
    surprisal = -F.log((count - 1 + prior) / (F.col("own") - 1 + _PRIOR_PAYMENTS))
    mean_surprisal = (F.sum(count * surprisal) / F.sum(count)).alias("usual")
    return join_aggregate(
        frequencies, frequencies, merchant_keys, mean_surprisal
    ).select(*merchant_keys, "value", (surprisal - F.col("usual")).alias("surprise"))
