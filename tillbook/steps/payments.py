"""Steps that transform payments and settlements into movements valued in GBP."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import movements
from tillbook.plans.models import Models
from tillbook.sources.tables import Sources


def filter_merchant_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter payments to crypto merchants."""
    return movements.filter_merchant_prefix(Sources(spark, source_dir).payments)


def classify_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each payment as invoice, direct, or neither."""
    classified = movements.classify_payment_method(Sources(spark, source_dir).payments)
    return classified.select("id", "createdat", "subtype", "payment_method")


def resolve_paid_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the amount actually paid for each payment."""
    classified = movements.classify_payment_method(Sources(spark, source_dir).payments)
    resolved = movements.resolve_paid_amount(classified)
    return resolved.select("id", "payment_method", "status", "paid_amount")


def conform_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform payments for all products to the movement schema."""
    return movements.conform_payments(Sources(spark, source_dir).payments)


def conform_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform settlements for all products to the movement schema."""
    return movements.conform_settlements(Sources(spark, source_dir).settlements)


def convert_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each movement's paid amount to GBP."""
    return _select_converted_movements(spark, source_dir, "paid_amount", "volume_gbp")


def convert_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each movement's source amount to GBP."""
    return _select_converted_movements(
        spark, source_dir, "source_amount", "deposit_amount_gbp"
    )


def convert_exit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each movement's target amount at the source currency's raw quote."""
    return _select_converted_movements(
        spark, source_dir, "target_amount", "exit_amount_gbp"
    )


def _select_converted_movements(
    spark: SparkSession, source_dir: str, *columns: str
) -> DataFrame:
    converted = Models.open(spark, source_dir).valued_movements
    return converted.select("id", "createdat", "sourcecurrency", *columns)
