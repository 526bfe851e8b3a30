"""Merchant payment volume and invoice conversion reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import or_zero, total
from tillbook.functions.statuses import (
    COMPLETED,
    PAID_IN_FULL,
    has_status,
    is_confirmed,
    is_invoice,
)
from tillbook.functions.times import day_of, month_of
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources


def compute_rolling_volume(valued_movements: DataFrame) -> DataFrame:
    """Aggregate volume per merchant and active day, with rolling totals over calendar days."""
    merchant_window = Window.partitionBy("merchantid").orderBy(F.unix_date("day"))

    def rolling_sum(start: int, end: int) -> Column:
        return or_zero(
            F.sum("volume_gbp").over(merchant_window.rangeBetween(start, end))
        )

    return (
        valued_movements.where(F.col("createdat").isNotNull())
        .groupBy("merchantid", day_of("createdat").alias("day"))
        .agg(
            F.count("*").alias("movements"),
            F.count_if(F.isnull("volume_gbp")).alias("unvalued"),
            total("volume_gbp").alias("volume_gbp"),
        )
        .withColumns(
            {
                "volume_7d_gbp": rolling_sum(-6, 0),
                "volume_30d_gbp": rolling_sum(-29, 0),
                "previous_30d_gbp": rolling_sum(-59, -30),
            }
        )
    )


def build_invoice_funnel(
    payments: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count invoices created, seen on chain, confirmed and by outcome, per merchant and month."""
    confirmation_counts = transactions.groupBy(F.col("paymentid").alias("id")).agg(
        F.count_if(is_confirmed(settings)).alias("confirmations")
    )
    outcomes = {
        "paid": has_status(*PAID_IN_FULL),
        **{
            status: has_status(status)
            for status in ("overpaid", "underpaid", "expired")
        },
        "other_status": ~has_status(*COMPLETED, "expired"),
    }
    return (
        payments.where(is_invoice())
        .join(confirmation_counts, "id", "left")
        .groupBy("merchantid", month_of("createdat").alias("month"))
        .agg(
            F.count("*").alias("invoices"),
            F.count("confirmations").alias("seen"),
            F.count_if(F.col("confirmations") > 0).alias("confirmed"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ],
        )
        .withColumn(
            "conversion", (F.col("paid") + F.col("overpaid")) / F.col("invoices")
        )
    )


def rolling_volume(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each merchant's daily paid volume in GBP, with trailing 7-day and 30-day totals."""
    return compute_rolling_volume(
        Models.open(spark, source_dir, settings).valued_movements
    )


def invoice_funnel(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the invoice funnel from creation through blockchain confirmation to outcome."""
    sources = Sources(spark, source_dir)
    return build_invoice_funnel(sources.payments, sources.chain_transactions, settings)
