"""Steps that derive each movement's hashes, wallets and type from blockchain transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import payment_fact, transactions
from tillbook.plans.models import Models
from tillbook.sources.tables import Sources


def filter_confirmed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return confirmed transactions."""
    return transactions.filter_confirmed_transactions(
        Sources(spark, source_dir).chain_transactions
    )


def filter_linked_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions that are linked to a payment."""
    return transactions.filter_linked_transactions(
        Sources(spark, source_dir).chain_transactions
    )


def flag_topups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each address is a top-up address."""
    return transactions.flag_topups(Sources(spark, source_dir).addresses).select(
        "id", "topup_mark"
    )


def join_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the address label and type for each transaction."""
    sources = Sources(spark, source_dir)
    joined = transactions.join_addresses(sources.chain_transactions, sources.addresses)
    return joined.select("_id", "addressid", "externalid", "type")


def join_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the destination wallet reported for each transaction."""
    sources = Sources(spark, source_dir)
    joined = transactions.join_destinations(
        sources.chain_transactions, sources.destinations
    )
    return joined.select("_id", "__v", "paymentid", "state", "txhash", "address")


def count_transaction_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hashes per payment and state, including states excluded from the facts."""
    grouped = Sources(spark, source_dir).chain_transactions.groupBy(
        "paymentid", "state"
    )
    return grouped.agg(transactions.count_transaction_hashes())


def collect_hashes_and_wallets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect hashes and wallets by payment and state, including states excluded from the facts."""
    linked = transactions.filter_linked_transactions(
        join_destinations(spark, source_dir)
    )
    return linked.groupBy("paymentid", "state").agg(
        *transactions.list_hashes_and_wallets()
    )


def join_transaction_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each movement to all of its transaction rollup rows."""
    models = Models.open(spark, source_dir)
    return payment_fact.join_transaction_rollup(
        models.movements, models.transaction_rollup
    )


def label_transaction_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each movement with its reported transaction type."""
    labelled = payment_fact.label_transaction_type(
        join_transaction_rollup(spark, source_dir)
    )
    return labelled.select("id", "type", "topup_mark", "transaction_type")
