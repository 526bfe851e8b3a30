"""The payment fact table: movements enriched with transactions, merchant details and GBP values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.merchants import exclude_demo_clients, join_merchants
from tillbook.operators.rates import convert_movements
from tillbook.settings import DEFAULTS, Settings

_CHAIN_DETAIL_COLUMNS = ("txhash", "txhash_count", "wallet_address")


def join_transaction_rollup(movements: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join the transaction rollup. Unmatched movements get nulls, even for `txhash_count`."""
    return lookup(movements, rollup, {"paymentid": "id"})


def label_transaction_type(movements: DataFrame) -> DataFrame:
    """Add `transaction_type`: "topup" for a top-up, otherwise the lowercased movement type."""
    return movements.withColumn(
        "transaction_type", F.lower(F.coalesce("topup_mark", "type"))
    )


def enrich_movements(
    movements: DataFrame,
    rollup: DataFrame,
    merchant_dim: DataFrame,
    rates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the payment fact: one row per movement, matching rollup row and matching dimension row.

    Only the rollup join needs a shuffle, so it runs before merchant routes fan out the rows. A
    rollup with only top-up markers yields the same rows without the hash and wallet columns.
    """
    return (
        movements.transform(join_transaction_rollup, rollup)
        .transform(label_transaction_type)
        .transform(join_merchants, merchant_dim)
        .transform(exclude_demo_clients, settings)
        .transform(convert_movements, rates, settings)
        .select(
            F.col("id").alias("paymentid"),
            "createdat",
            "transaction_type",
            F.col("payment_method").alias("sub_type"),
            "status",
            F.col("paid_amount").alias("volume"),
            F.col("sourcecurrency").alias("volume_currency"),
            "volume_gbp",
            "deposit_amount_gbp",
            F.col("source_amount").alias("deposit_amount"),
            F.col("sourcecurrency").alias("deposit_currency"),
            "exit_amount_gbp",
            F.col("target_amount").alias("exit_amount"),
            F.col("targetcurrency").alias("exit_currency"),
            "merchantid",
            "client",
            "legal_entity",
            "vendor",
            *[name for name in _CHAIN_DETAIL_COLUMNS if name in rollup.columns],
            "accountid",
        )
    )
