"""Approximate quantiles of payment volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sketches.lanes import with_partition_salt

# A KLL sketch of this size has a normalized rank error of about 0.04% and uses about 200 KB.
_SKETCH_SIZE = 8192
_PERCENTILES = (50, 90, 99)


def estimate_volume_quantiles(valued_movements: DataFrame) -> DataFrame:
    """Estimate quantiles of positive volumes per currency and overall (as a null-currency row)."""
    probabilities = F.array(*[F.lit(percentile / 100) for percentile in _PERCENTILES])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), probabilities
    )
    return (
        with_partition_salt(valued_movements.where(F.col("volume_gbp") > 0))
        .groupBy("sourcecurrency", "lane")
        .agg(
            F.kll_sketch_agg_double("volume_gbp", _SKETCH_SIZE).alias("sketch"),
            F.count("*").alias("movements"),
        )
        .rollup("sourcecurrency")
        .agg(F.sum("movements").alias("movements"), quantiles.alias("quantiles"))
        .select(
            "sourcecurrency",
            "movements",
            *[
                F.col("quantiles")[i].alias(f"p{p}_gbp")
                for i, p in enumerate(_PERCENTILES)
            ],
        )
    )


def approx_volume_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and tail percentiles of payment size in GBP, for pricing and limits."""
    return estimate_volume_quantiles(
        Models.open(spark, source_dir, settings).valued_movements
    )
