"""Merge the document feed into stored copies of the replicated transaction tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.documents import (
    accepted,
    get_latest_versions,
    parse_deliveries,
    rejected,
    unnest_child_table,
    parse_valid_documents,
)
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import materialize, resolve_output_folder

VERSION_COLUMNS = ("updatedat", "__v")


def select_documents_to_upsert(
    documents: DataFrame, existing_df: DataFrame, *columns: str
) -> DataFrame:
    """Select each transaction's latest document, unless the stored row is at least as recent.

    Returns `_id`, the version columns, the given columns and `action` ("inserted" or "updated").
    `receivedat` is used as `loadedat`. Only the key and version columns of `existing_df` are read.
    """
    documents = documents.withColumnRenamed("receivedat", "loadedat")
    existing_versions = existing_df.select(
        "_id", F.struct(*VERSION_COLUMNS).alias("stored")
    )
    is_new = F.isnull("stored")
    return (
        get_latest_versions(documents, *VERSION_COLUMNS, *columns)
        .join(existing_versions, "_id", "left")
        .where(is_new | (F.struct(*VERSION_COLUMNS) > F.col("stored")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
        .drop("stored")
    )


def merge_transactions(documents: DataFrame, transactions: PublishedTable) -> DataFrame:
    """Upsert new and updated transactions, and return their `_id` and `action`."""
    existing_df = transactions.read()
    value_columns = [
        name for name in existing_df.columns if name not in ("_id", *VERSION_COLUMNS)
    ]
    upserts = materialize(
        select_documents_to_upsert(documents, existing_df, *value_columns)
    )
    if not upserts.isEmpty():
        transactions.upsert(upserts.select(*existing_df.columns), key=["_id"])
    return upserts.select("_id", "action")


def merge_destinations(
    documents: DataFrame, destinations: PublishedTable, versions: PublishedTable
) -> None:
    """Replace each new or updated transaction's destinations with those of its latest document.

    `versions` tracks which parent version the child rows came from. It is written last, so a retry
    after a failure between the two writes selects the same documents again.
    """
    upserts = materialize(
        select_documents_to_upsert(documents, versions.read(), "destinations")
    )
    if upserts.isEmpty():
        return
    parent_key = "_sdc_source_key__id"
    wallets = unnest_child_table(upserts, "destinations", key="_id", value="address")
    destinations.upsert(
        wallets, key=[parent_key], remove=upserts.select(F.col("_id").alias(parent_key))
    )
    versions.upsert(upserts.select("_id", *VERSION_COLUMNS), key=["_id"])


def get_or_create_table(source_df: DataFrame, path: str) -> PublishedTable:
    """Return the table at `path`, initialising it from `source_df` if it does not exist."""
    table = PublishedTable(source_df.sparkSession, path)
    return table if table.exists() else table.publish(source_df)


def validate_and_quarantine_feed(sources: Sources, folder: str) -> DataFrame:
    """The feed's valid documents, once the others are in the folder's `rejected_deliveries`."""
    feed = materialize(parse_deliveries(sources.transaction_documents))
    quarantine = PublishedTable(sources.spark, f"{folder}/rejected_deliveries")
    quarantine.upsert(rejected(feed), ["deliveryid"])
    return accepted(feed)


def upsert_chain_transactions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the transaction table, keeping each transaction's latest version.

    Publishes `chain_transactions`, initialised from the source, and adds invalid deliveries to
    `rejected_deliveries`. Returns the table with this run's `action` on each row.
    """
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, target_dir)
    sources.check(["chain_transactions", "transaction_documents"])
    table = get_or_create_table(
        sources.chain_transactions, f"{folder}/chain_transactions"
    )
    actions = merge_transactions(validate_and_quarantine_feed(sources, folder), table)
    merged_df = lookup(table.read().drop("loadedat"), actions, ["_id"])
    return merged_df.fillna({"action": "unchanged"})


def sync_destinations(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync destinations with the feed, deleting array positions missing from a newer version.

    Publishes `destinations`, initialised from the source, and returns it.
    """
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, target_dir)
    sources.check(["chain_transactions", "destinations", "transaction_documents"])
    table = get_or_create_table(sources.destinations, f"{folder}/destinations")
    parents = sources.chain_transactions.select("_id", *VERSION_COLUMNS)
    versions = get_or_create_table(parents, f"{folder}/destination_versions")
    merge_destinations(
        parse_valid_documents(sources.transaction_documents), table, versions
    )
    return table.read()
