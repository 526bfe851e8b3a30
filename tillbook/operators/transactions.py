"""Aggregate blockchain transactions by payment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import contains_ignore_case, concat_sorted
from tillbook.functions.statuses import is_confirmed
from tillbook.operators.joins import lookup
from tillbook.settings import DEFAULTS, Settings


def filter_confirmed_transactions(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep only confirmed transactions."""
    return transactions.where(is_confirmed(settings))


def filter_linked_transactions(transactions: DataFrame) -> DataFrame:
    """Drop transactions without a payment ID (sweeps and faults)."""
    return transactions.where(F.col("paymentid").isNotNull())


def flag_topups(addresses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `topup_mark`: "Topup" if `type` or `externalid` contains the top-up marker, else null."""
    marker = settings.topup_marker
    is_topup = contains_ignore_case("type", marker) | contains_ignore_case(
        "externalid", marker
    )
    return addresses.withColumn("topup_mark", F.when(is_topup, "Topup"))


def join_addresses(transactions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join transactions to their addresses. Address columns are null if there is no match."""
    return lookup(transactions, addresses, {"id": "addressid"})


def join_destinations(transactions: DataFrame, destinations: DataFrame) -> DataFrame:
    """Add `address`, the destination wallet whose array index equals the document version.

    This is how the fact tables define a transaction's wallet; `audit_wallet_lookup` reports the
    cases where it is not the first destination.
    """
    join_keys = {"_sdc_source_key__id": "_id", "_sdc_level_0_id": "__v"}
    return lookup(transactions, destinations, join_keys)


def count_transaction_hashes() -> Column:
    """Return an aggregate expression that counts non-null hashes, including duplicates."""
    return F.count("txhash").alias("txhash_count")


def list_hashes_and_wallets() -> list[Column]:
    """Return aggregates that concatenate hashes and wallets, each sorted for determinism."""
    return [
        concat_sorted("txhash").alias("txhash"),
        concat_sorted("address").alias("wallet_address"),
    ]


def mark_transactions(
    transactions: DataFrame, addresses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return confirmed transactions linked to a payment, with `topup_mark` added.

    Only top-up addresses are joined, since other addresses would not affect the result.
    """
    eligible_transactions = filter_linked_transactions(
        filter_confirmed_transactions(transactions, settings)
    )
    topup_addresses = flag_topups(addresses, settings).where(
        F.col("topup_mark").isNotNull()
    )
    return join_addresses(
        eligible_transactions, topup_addresses.select("id", "topup_mark")
    )


def rollup_transactions(
    transactions: DataFrame,
    addresses: DataFrame,
    destinations: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate hashes and wallets by payment, or by payment and top-up flag.

    `settings.transaction_grain` selects the grouping.
    """
    enriched = join_destinations(
        mark_transactions(transactions, addresses, settings), destinations
    )
    aggregates = [count_transaction_hashes(), *list_hashes_and_wallets()]
    if settings.transaction_grain == "payment":
        return enriched.groupBy("paymentid").agg(
            F.max("topup_mark").alias("topup_mark"), *aggregates
        )
    return enriched.groupBy("paymentid", "topup_mark").agg(*aggregates)


def rollup_marks(
    transactions: DataFrame, addresses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return only the rollup's `paymentid` and `topup_mark`, skipping the destinations join.

    At payment grain, only top-ups are returned, since other rows would not affect the fact table.
    """
    topup_flags = mark_transactions(transactions, addresses, settings).select(
        "paymentid", "topup_mark"
    )
    if settings.transaction_grain == "payment":
        topup_flags = topup_flags.where(F.col("topup_mark").isNotNull())
    return topup_flags.distinct()
