"""End-to-end pipeline from the raw blockchain document feed to the published fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.concurrency import map_concurrently
from tillbook.ingest.merge import (
    VERSION_COLUMNS,
    merge_destinations,
    merge_transactions,
    validate_and_quarantine_feed,
    get_or_create_table,
    select_documents_to_upsert,
)
from tillbook.operators.joins import semi_join
from tillbook.plans.models import Models
from tillbook.plans.publish import ensure_facts_published
from tillbook.plans.refresh import FOLLOWS_FEED_KEY, restate_payments, restate_revenue
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.schemas import SCHEMAS
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import materialize, resolve_output_folder


def with_merged_feed(models: Models, output_dir: str) -> Models:
    """Return models that read the transaction tables merged from the feed in `output_dir`."""
    spark = models.sources.spark
    table_names = ("chain_transactions", "destinations")
    merged_tables = {
        name: PublishedTable(spark, f"{output_dir}/{name}").read()
        for name in table_names
    }
    return models.with_tables(**merged_tables)


def publish_from_document_feed(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the document feed into the transaction tables and incrementally update both facts.

    Only payments that an upserted transaction references, or previously referenced, are
    recomputed. Unpublished facts are first built from the sources. Returns the revenue fact.

    `fact_transactions` tracks the version and payment ID of each transaction as last applied to
    the facts. It is written last, so a retry after a failure at any step finds the same payments.
    """
    models = Models.open(spark, source_dir, settings)
    output_dir = resolve_output_folder(spark, target_dir)
    sources = models.sources
    sources.check(SCHEMAS)
    payments, revenue = ensure_facts_published(models, output_dir)
    source_versions = sources.chain_transactions.select(
        "_id", *VERSION_COLUMNS, "paymentid"
    )
    applied_versions = PublishedTable(spark, f"{output_dir}/fact_transactions")
    if not all(FOLLOWS_FEED_KEY in fact.stored.notes() for fact in (payments, revenue)):
        applied_versions.publish(source_versions)

    seed_tables = {
        "chain_transactions": sources.chain_transactions,
        "destinations": sources.destinations,
        "destination_versions": source_versions.drop("paymentid"),
    }
    transactions, destinations, destination_versions = map_concurrently(
        spark,
        lambda name: get_or_create_table(seed_tables[name], f"{output_dir}/{name}"),
        seed_tables,
    )
    documents = validate_and_quarantine_feed(sources, output_dir)
    merge_transactions(documents, transactions)
    merge_destinations(documents, destinations, destination_versions)

    upserts = materialize(
        select_documents_to_upsert(
            documents, applied_versions.read(), "paymentid"
        ).drop("action")
    )
    if not upserts.isEmpty():
        superseded = semi_join(applied_versions.read(), upserts, ["_id"])
        affected_ids = upserts.unionByName(superseded).select("paymentid").dropna()
        merged_models = with_merged_feed(models, output_dir)
        affected_ids = restate_payments(
            payments, merged_models, affected_ids, {FOLLOWS_FEED_KEY: True}
        )
        restate_revenue(
            revenue,
            payments.read(),
            merged_models,
            affected_ids,
            {FOLLOWS_FEED_KEY: True},
        )
        applied_versions.upsert(upserts, ["_id"])
    return revenue.read()
