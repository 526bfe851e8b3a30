"""Standalone jobs that build each intermediate model from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ledger import VALUED_COLUMNS
from tillbook.operators.ledger_scope import with_scope_verdict
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources


def collate_movements(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union crypto merchants' payments and settlements, including the amount actually paid."""
    return Models.open(spark, source_dir, settings).movements


def merchant_dimension(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each merchant's standardised client name, legal entity and route vendors."""
    return Models.open(spark, source_dir, settings).merchant_dimension


def transaction_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate confirmed blockchain transactions per payment: hashes, wallets and top-up flag."""
    return Models.open(spark, source_dir, settings).transaction_rollup


def ledger_scope(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each ledger row as in scope for crypto revenue, or with the rule that excludes it."""
    classified = with_scope_verdict(Sources(spark, source_dir).ledger, settings)
    return classified.select("id", "transactionid", "createdat", "verdict")


def ledger_in_gbp(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert in-scope ledger rows to GBP at their daily rate, with manual adjustments unpacked."""
    return Models.open(spark, source_dir, settings).detailed_entries.select(
        *VALUED_COLUMNS
    )


def ledger_entries(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify in-scope ledger rows into revenue, refund, cost and exchange categories."""
    return Models.open(spark, source_dir, settings).detailed_entries
