"""Steps that read sources and materialize models."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.models import Models
from tillbook.sources import documents
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import resolve_output_folder


def scan_source(
    spark: SparkSession, source_dir: str, table: str = "ledger"
) -> DataFrame:
    """Validate a source table against its declared schema and read it."""
    sources = Sources(spark, source_dir)
    sources.check([table])
    return sources.read(table)


def ingest_transaction_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the feed's valid documents into typed rows with arrival times. Nothing is written."""
    return documents.parse_valid_documents(
        Sources(spark, source_dir).transaction_documents
    )


def unnest_child_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode stored transactions' paying wallets into a child table shaped like `destinations`."""
    transactions = Sources(spark, source_dir).chain_transactions
    return documents.unnest_child_table(
        transactions, "sources", key="_id", value="address"
    )


def materialize_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    model: str = "valued_movements",
) -> DataFrame:
    """Publish a `Models` relation as a table of the same name and read it back."""
    model_df = getattr(Models.open(spark, source_dir), model)
    return (
        PublishedTable(spark, f"{resolve_output_folder(spark, target_dir)}/{model}")
        .publish(model_df)
        .read()
    )
