"""Segment merchants by payment size and product mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import log_size
from tillbook.functions.statuses import is_invoice, is_payout
from tillbook.operators.rates import with_payment_value_gbp
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.workspace import materialize

FEATURES = ("log_size", "invoice_share", "payout_share")


def merchant_profiles(valued_payments: DataFrame, min_payments: int = 3) -> DataFrame:
    """Compute `FEATURES` for merchants with at least `min_payments` payments valued in GBP."""
    return (
        valued_payments.where(
            log_size("value_gbp").isNotNull() & F.col("merchantid").isNotNull()
        )
        .groupBy("merchantid")
        .agg(
            F.avg(log_size("value_gbp")).alias("log_size"),
            F.avg(is_invoice().cast("int")).alias("invoice_share"),
            F.avg(is_payout().cast("int")).alias("payout_share"),
            F.count("*").alias("payments"),
        )
        .where(F.col("payments") >= min_payments)
        .drop("payments")
    )


def assign_segments(
    profiles: DataFrame, num_segments: int, num_runs: int = 3
) -> DataFrame:
    """Add `segment` using k-means on unit-variance features, keeping the lowest-cost run."""
    profiles = materialize(profiles)
    if profiles.select(*FEATURES).distinct().count() < 2:
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        profiles
    )
    scaled_df = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    candidate_models = (
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        ).fit(scaled_df)
        for seed in range(num_runs)
    )
    best_model = min(candidate_models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*profiles.columns, "segment")


def merchant_segments(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    segments: int = 4,
) -> DataFrame:
    """Cluster merchants into segments (four by default) by payment size and product mix."""
    models = Models.open(spark, source_dir, settings)
    profiles = merchant_profiles(
        with_payment_value_gbp(models.sources.payments, models.rates)
    )
    return assign_segments(profiles, segments)
