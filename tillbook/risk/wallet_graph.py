"""Wallet graph analysis: ownership clusters, exposure to rejected wallets and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.graph import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.page_rank import page_rank
from tillbook.operators.search import find_nearest_origins
from tillbook.operators.transactions import filter_confirmed_transactions
from tillbook.operators.wallets import (
    explode_paying_wallets,
    get_receiving_wallets,
    get_rejected_wallets,
)
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize


def cluster_wallets_by_owner(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each paying wallet with its cluster's ID (minimum address) and size.

    Linking a transaction's wallets to their minimum address gives the same connected components as
    linking all pairs.
    """
    confirmed = filter_confirmed_transactions(transactions, settings)
    edges = explode_paying_wallets(confirmed, F.array_min("sources")).toDF("a", "b")
    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup(components, clusters, ["component"], "inner").select(
        F.col("node").alias("wallet"), "cluster_id", "cluster_size"
    )


def compute_exposure_to_rejected(
    transactions: DataFrame, destinations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each wallet reachable by transfers from a rejected one, with the minimum hop count."""
    confirmed = filter_confirmed_transactions(transactions, settings)
    reachable = find_nearest_origins(
        get_rejected_wallets(transactions).toDF("node"),
        inputs=materialize(
            explode_paying_wallets(confirmed, "_id").toDF("link", "node")
        ),
        outputs=get_receiving_wallets(destinations).toDF("link", "node"),
    )
    return reachable.toDF("wallet", "hops", "nearest_flagged")


def compute_flow_centrality(
    transactions: DataFrame, destinations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each wallet's degrees and PageRank in the unweighted payer-to-payee graph."""
    confirmed = filter_confirmed_transactions(transactions, settings)
    payees = get_receiving_wallets(destinations).join(confirmed, "_id", "left_semi")
    ranks = page_rank(
        inputs=explode_paying_wallets(confirmed, "_id").toDF("link", "node"),
        outputs=payees.toDF("link", "node"),
    )
    return ranks.withColumnRenamed("node", "wallet")


def wallet_clusters(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster wallets by likely owner, using the common-input-ownership heuristic."""
    return cluster_wallets_by_owner(
        Sources(spark, source_dir).chain_transactions, settings
    )


def wallet_exposure(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each wallet's distance, in transfers, from wallets whose deposits were rejected."""
    sources = Sources(spark, source_dir)
    return compute_exposure_to_rejected(
        sources.chain_transactions, sources.destinations, settings
    )


def wallet_rank(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score wallets by their centrality in the flow of funds, to identify hubs."""
    sources = Sources(spark, source_dir)
    return compute_flow_centrality(
        sources.chain_transactions, sources.destinations, settings
    )
