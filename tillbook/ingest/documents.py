"""Load raw transaction documents into typed rows, and their wallet lists into child tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.operators.joins import union_by_name
from tillbook.sources.documents import (
    accepted,
    get_latest_versions,
    parse_deliveries,
    read_document_files,
    rejected,
    unnest_child_table,
    parse_valid_documents,
)
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import materialize, resolve_output_folder


def load_deliveries(deliveries: DataFrame, target_dir: str | None = None) -> DataFrame:
    """Publish valid deliveries as `documents` and the rest as `rejected_documents`."""
    spark = deliveries.sparkSession
    output_dir = resolve_output_folder(spark, target_dir)
    parsed = materialize(parse_deliveries(deliveries))
    PublishedTable(spark, f"{output_dir}/rejected_documents").publish(rejected(parsed))
    documents = accepted(parsed).drop("receivedat")
    return PublishedTable(spark, f"{output_dir}/documents").publish(documents).read()


def load_transaction_documents(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the document feed into typed rows, one per delivery, and quarantine invalid records."""
    sources = Sources(spark, source_dir).check(["transaction_documents"])
    return load_deliveries(sources.transaction_documents, target_dir)


def load_document_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    one_per_file: bool = False,
) -> DataFrame:
    """Load a folder of JSON files (one document per line or per file) the same way as the feed."""
    return load_deliveries(
        read_document_files(spark, source_dir, one_per_file), target_dir
    )


def unnest_document_wallets(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Flatten the wallet lists of each transaction's latest document into two child tables.

    Publishes `document_sources` and `document_destinations`, and returns their union with a
    `side` column.
    """
    output_dir = resolve_output_folder(spark, target_dir)
    sources = Sources(spark, source_dir).check(["transaction_documents"])
    documents = parse_valid_documents(sources.transaction_documents)
    latest_documents = materialize(
        get_latest_versions(documents, "sources", "destinations")
    )

    def publish_wallets(side: str) -> DataFrame:
        wallets = unnest_child_table(
            latest_documents, f"{side}s", key="_id", value="address"
        )
        table = PublishedTable(spark, f"{output_dir}/document_{side}s").publish(wallets)
        return table.read().select(
            "_sdc_source_key__id",
            F.lit(side).alias("side"),
            "_sdc_level_0_id",
            "address",
        )

    return union_by_name(
        map_concurrently(spark, publish_wallets, ["source", "destination"])
    )
