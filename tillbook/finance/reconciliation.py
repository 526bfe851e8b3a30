"""Reconcile payments against the ledger and against blockchain transfers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.amounts import token_value, try_exact_amount
from tillbook.functions.columns import total
from tillbook.functions.statuses import (
    COMPLETED,
    has_status,
    is_confirmed,
    is_payout,
    is_test_chain,
)
from tillbook.functions.times import day_of
from tillbook.operators.joins import union_by_name
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources

YEAR_END_CLOSE = date(2021, 1, 1)


def find_ledger_breaks(
    movements: DataFrame, entries: DataFrame, as_of: date
) -> DataFrame:
    """Find transactions paid but not booked, booked with no movement, or with a merchant mismatch.

    Both sides are unioned and counted per transaction and merchant, which avoids a join.
    """
    movement_rows = movements.where(F.col("id").isNotNull()).select(
        F.col("id").alias("transactionid"),
        "merchantid",
        "createdat",
        F.lit(1).alias("movements"),
        (F.col("paid_amount") > 0).cast("int").alias("paid"),
    )
    entry_rows = entries.select(
        "transactionid",
        "merchantid",
        "createdat",
        F.lit(1).alias("entries"),
        "gross_gbp",
    )
    aggregates = [
        *[
            total(name).alias(name)
            for name in ("movements", "entries", "gross_gbp", "paid")
        ],
        F.min("createdat").alias("createdat"),
    ]
    per_transaction = (
        union_by_name([movement_rows, entry_rows])
        .groupBy("transactionid", "merchantid")
        .agg(*aggregates)
        .groupBy("transactionid")
        .agg(*aggregates, F.bool_or(F.col("movements") == 0).alias("has_stranger"))
    )
    break_type = (
        F.when((F.col("entries") == 0) & (F.col("paid") > 0), "no_entry")
        .when(F.col("movements") == 0, "no_movement")
        .when(F.col("has_stranger"), "merchant_mismatch")
    )
    return per_transaction.where(break_type.isNotNull()).select(
        "transactionid",
        break_type.alias("break_type"),
        "movements",
        "entries",
        "gross_gbp",
        F.col("createdat").alias("first_seen"),
        F.datediff(F.lit(as_of), day_of("createdat")).alias("age_days"),
    )


def compute_onchain_differences(
    payments: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each completed payment with the exact sum of its confirmed, non-test transfers.

    Integer and fractional parts are summed separately to avoid overflow. Values of 10^20 or more
    are returned as null, but the verdict is still exact.
    """
    amount = F.when(is_payout(), F.col("targetamount")).otherwise(F.col("paidamount"))
    currency = F.when(is_payout(), F.col("targetcurrency")).otherwise(
        F.col("sourcecurrency")
    )
    expected_amounts = payments.where(has_status(*COMPLETED)).select(
        F.col("id").alias("paymentid"),
        currency.alias("currency"),
        try_exact_amount(amount, DecimalType(36, 18)).alias("expected"),
    )
    per_token = (
        transactions.where(is_confirmed(settings) & ~is_test_chain())
        .withColumn("value", token_value("amount", "decimals"))
        .groupBy("paymentid", F.col("currency").alias("token"))
        .agg(
            F.count("*").alias("seen"),
            F.count("value").alias("usable"),
            F.sum(F.floor("value")).alias("whole"),
            F.sum(_fractional_part("value")).alias("fraction"),
        )
    )
    same_currency = F.col("token") == F.col("currency")
    sum_cols = ("usable", "whole", "fraction")
    totals = (
        expected_amounts.join(per_token, "paymentid", "left")
        .groupBy("paymentid", "currency", "expected")
        .agg(
            total("seen").alias("transfers"),
            *[
                total(F.when(same_currency, F.col(name))).alias(name)
                for name in sum_cols
            ],
        )
    )
    fraction = F.col("fraction").cast(DecimalType(32, 18))
    integer_diff = F.col("whole") - F.floor("expected")
    difference = _combine_token_parts(
        integer_diff, fraction - _fractional_part("expected")
    )
    verdict = (
        F.when(F.isnull("expected") | (F.col("usable") < F.col("transfers")), "unknown")
        .when((integer_diff > 0) | (difference > 0), "over")
        .when(difference < 0, "short")
        .otherwise("match")
    )
    return totals.select(
        "paymentid",
        "currency",
        F.col("expected").cast(DecimalType(38, 18)),
        "transfers",
        _combine_token_parts(F.col("whole"), fraction).alias("onchain"),
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def reconciliation_breaks(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    as_of: date = YEAR_END_CLOSE,
) -> DataFrame:
    """List reconciliation breaks between payments and the ledger, with their age in days."""
    models = Models.open(spark, source_dir, settings)
    return find_ledger_breaks(models.movements, models.entries, as_of)


def onchain_amount_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each completed payment with its on-chain transfers, to the smallest token unit."""
    sources = Sources(spark, source_dir)
    return compute_onchain_differences(
        sources.payments, sources.chain_transactions, settings
    )


def _fractional_part(col_name: str) -> Column:
    return (F.col(col_name) - F.floor(col_name)).cast(DecimalType(18, 18))


def _combine_token_parts(integer_part: Column, fraction: Column) -> Column:
    """Return the sum of both parts as decimal(38,18), or null on overflow.

    The addition is done in the token's smallest unit to avoid precision loss.
    """
    units_per_token = F.lit(10**18).cast(DecimalType(19, 0))
    carry = F.floor(fraction)
    remainder = ((fraction - carry).cast(DecimalType(18, 18)) * units_per_token).cast(
        DecimalType(18, 0)
    )
    units = F.try_add(F.try_multiply(integer_part + carry, units_per_token), remainder)
    return F.concat(units.cast("string"), F.lit("e-18")).cast(DecimalType(38, 18))
