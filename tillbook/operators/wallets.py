"""Extract the source and destination wallets of blockchain transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.functions.statuses import is_confirmed, is_incoming
from tillbook.settings import DEFAULTS, Settings


def distinct_source_wallets() -> Column:
    """Return an array of a transaction's distinct, non-null source wallets."""
    return F.array_except("sources", F.array(F.lit(None).cast("string")))


def explode_paying_wallets(
    transactions: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return one row per transaction and source `wallet`, with the given transaction columns."""
    with_wallets = transactions.select(
        *columns, distinct_source_wallets().alias("wallet")
    )
    return with_wallets.withColumn("wallet", F.explode("wallet"))


def get_receiving_wallets(destinations: DataFrame) -> DataFrame:
    """Return the transaction `_id` and `wallet` for each destination with a non-null address."""
    return destinations.where(F.col("address").isNotNull()).select(
        F.col("_sdc_source_key__id").alias("_id"), F.col("address").alias("wallet")
    )


def filter_deposits(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep only confirmed incoming transactions."""
    return transactions.where(is_confirmed(settings) & is_incoming())


def get_rejected_wallets(transactions: DataFrame) -> DataFrame:
    """Return the distinct source wallets of rejected deposits."""
    rejected_deposits = transactions.where(
        (F.col("state") == "rejected") & is_incoming()
    )
    return explode_paying_wallets(rejected_deposits).distinct()
