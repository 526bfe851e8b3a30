"""Detect payments whose fee rate is an outlier for their merchant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_amount
from tillbook.functions.columns import all_present, or_zero
from tillbook.functions.statuses import PAID_IN_FULL, has_status
from tillbook.operators.joins import lookup
from tillbook.operators.ledger import deduplicate_entries
from tillbook.operators.quantiles import median, rank_values
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize


def compute_fee_rates(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the `fee` charged in each fully paid payment's own currency, and its `fee_rate`."""
    fee_entries = deduplicate_entries(
        ledger.where(F.upper("transactiontype") == "FEE"),
        "transactionid",
        "currency",
        "amount",
    )
    fees = (
        fee_entries.groupBy("transactionid", "currency")
        .agg(F.sum(to_amount("amount")))
        .toDF("id", "sourcecurrency", "fee")
    )
    return (
        payments.where(
            has_status(*PAID_IN_FULL) & all_present("merchantid", "sourcecurrency")
        )
        .select(
            "id",
            "merchantid",
            "sourcecurrency",
            to_amount("sourceamount").alias("amount"),
        )
        .where(F.col("amount") > 0)
        .join(fees, ["id", "sourcecurrency"], "left")
        .withColumns(
            {"fee": or_zero("fee"), "fee_rate": or_zero("fee") / F.col("amount")}
        )
    )


def find_fee_outliers(
    fee_rates: DataFrame, tolerance: float = 0.5, min_payments: int = 5
) -> DataFrame:
    """Return payments with a rate outside a relative `tolerance` of the merchant's exact median."""
    fee_rates = materialize(fee_rates)
    merchant_medians = (
        rank_values(fee_rates, ["merchantid"], "fee_rate")
        .where(F.col("ranked") >= min_payments)
        .groupBy("merchantid")
        .agg(median("fee_rate").alias("usual_rate"))
    )
    rate = F.col("fee_rate")
    median_rate = F.col("usual_rate")
    is_over = rate > (1 + tolerance) * median_rate
    is_under = rate < (1 - tolerance) * median_rate
    return (
        lookup(
            fee_rates,
            materialize(merchant_medians.where(median_rate > 0)),
            ["merchantid"],
            "inner",
        )
        .where(is_over | is_under)
        .select(
            "id",
            "merchantid",
            "sourcecurrency",
            "fee",
            rate,
            median_rate,
            (F.col("fee") - median_rate * F.col("amount")).alias("gap"),
            F.when(is_over, "over").otherwise("under").alias("verdict"),
        )
    )


def fee_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments charged far above or below their merchant's median fee rate, or no fee."""
    sources = Sources(spark, source_dir)
    return find_fee_outliers(compute_fee_rates(sources.payments, sources.ledger))
