"""Incremental refreshes that recompute only the IDs affected by a new load.

A load consists of the rows with `loadedat >= loaded_from`. Each fact stores a watermark per source,
and rows between the watermark and `loaded_from` are also merged, so none are skipped. Affected IDs
are rebuilt from all their rows, old and new, so refreshes are idempotent and overlapping loads are
safe. A fact can only be refreshed with the settings it was built with.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.functions.columns import ColumnOrName, is_true
from tillbook.functions.times import timestamp_literal
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.ledger import enrich_entries, linked_transaction_id
from tillbook.operators.revenue_fact import reconcile_revenue
from tillbook.operators.sieve import prefilter_by_keys, bloom_filtered_lookup
from tillbook.plans.models import Models
from tillbook.plans.publish import (
    WATERMARK_PREFIX,
    PAYMENT_FACT,
    PAYMENT_SOURCES,
    FactTable,
    load_notes,
    publish_payments,
    ensure_facts_published,
)
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.schemas import (
    MODEL_SOURCES,
    PAYMENT_ID_COLUMNS,
    REPLICATED_SOURCES,
)
from tillbook.storage.published import CommitMetadata
from tillbook.storage.workspace import materialize, resolve_output_folder

LATEST_LOAD_START = datetime(2020, 12, 1)

# Commit metadata key set once a fact's transactions come from the document feed instead of loads.
FOLLOWS_FEED_KEY = "follows_feed"


def restate_payments(
    table: FactTable, models: Models, ids: DataFrame, metadata: CommitMetadata
) -> DataFrame:
    """Recompute the payment fact rows for the single-column `ids` and return the distinct IDs."""
    sources = models.sources
    affected_ids = materialize(ids.toDF("paymentid").distinct())
    filtered_sources = {
        name: _filter_by_ids(sources.read(name), PAYMENT_ID_COLUMNS[name], affected_ids)
        for name in ("payments", "settlements")
    }
    # The other three tables are only used for lookups, so false positives are harmless. Prefilter
    # them at scan time, since a left join would otherwise shuffle them in full.
    transactions = materialize(
        prefilter_by_keys(sources.chain_transactions, affected_ids, ["paymentid"])
    )
    filtered_sources["chain_transactions"] = transactions
    filtered_sources["addresses"] = prefilter_by_keys(
        sources.addresses, transactions, {"addressid": "id"}
    )
    filtered_sources["destinations"] = prefilter_by_keys(
        sources.destinations, transactions, {"_id": "_sdc_source_key__id"}
    )
    table.restate(
        affected_ids, models.with_tables(**filtered_sources).payment_fact, metadata
    )
    return affected_ids


def restate_revenue(
    table: FactTable,
    payment_fact: DataFrame,
    models: Models,
    ids: DataFrame,
    metadata: CommitMetadata,
) -> DataFrame:
    """Recompute the revenue fact rows for the single-column `ids` and return the distinct IDs."""
    affected_ids = materialize(ids.toDF("transactionid").distinct())
    ledger_join_key = (
        linked_transaction_id() if models.settings.link_adjustments else "transactionid"
    )
    ledger = _filter_by_ids(models.sources.ledger, ledger_join_key, affected_ids)
    entries = models.with_tables(ledger=ledger).entries
    payments = _filter_by_ids(payment_fact, "paymentid", affected_ids)
    payments, entries = map_concurrently(
        ids.sparkSession, materialize, [payments, entries]
    )
    restated = reconcile_revenue(
        payments, enrich_entries(entries, models.sources.merchants)
    )
    table.restate(affected_ids, restated, metadata)
    return affected_ids


def refresh_payment_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    loaded_from: datetime = LATEST_LOAD_START,
) -> DataFrame:
    """Merge newly loaded payments, settlements and transactions into the payment fact.

    If the fact is not yet published, it is first built from rows loaded before `loaded_from`.
    Returns the table with a `refreshed` flag on the recomputed rows.
    """
    models = Models.open(spark, source_dir, settings)
    models.sources.check(PAYMENT_SOURCES)
    table = FactTable(spark, target_dir, PAYMENT_FACT)
    if not table.stored.exists():
        publish_payments(
            _filter_loaded_before(models, loaded_from, *PAYMENT_ID_COLUMNS), table
        )
    table.check_settings(settings)
    changed_ids = _get_changed_payment_ids(table, models, loaded_from)
    metadata = load_notes(models, PAYMENT_ID_COLUMNS)
    return _mark_refreshed(
        table, restate_payments(table, models, changed_ids, metadata)
    )


def refresh_revenue_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    loaded_from: datetime = LATEST_LOAD_START,
) -> DataFrame:
    """Merge newly loaded ledger entries into the revenue fact, restating existing transactions.

    Unpublished facts are built first, the revenue fact from entries loaded before `loaded_from`.
    Returns the table with a `refreshed` flag on the recomputed rows.
    """
    models = Models.open(spark, source_dir, settings)
    output_dir = resolve_output_folder(spark, target_dir)
    models.sources.check(MODEL_SOURCES)
    payments, table = ensure_facts_published(
        _filter_loaded_before(models, loaded_from, "ledger"), output_dir
    )
    changed_ids = _get_changed_transaction_ids(table, models, loaded_from)
    metadata = load_notes(models, ["ledger"])
    return _mark_refreshed(
        table, restate_revenue(table, payments.read(), models, changed_ids, metadata)
    )


def refresh_reporting_models(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    loaded_from: datetime = LATEST_LOAD_START,
) -> DataFrame:
    """Merge a load of all four replicated sources into both facts, and return control totals.

    Revenue is restated for both new ledger entries and changed payments, so both facts match the
    result of a full build. Unpublished facts are first built without the new load.
    """
    models = Models.open(spark, source_dir, settings)
    output_dir = resolve_output_folder(spark, target_dir)
    models.sources.check(MODEL_SOURCES)
    payments, revenue = ensure_facts_published(
        _filter_loaded_before(models, loaded_from, *REPLICATED_SOURCES), output_dir
    )

    metadata = load_notes(models, PAYMENT_ID_COLUMNS)
    restate_payments(
        payments,
        models,
        _get_changed_payment_ids(payments, models, loaded_from),
        metadata,
    )
    changed_ids = _get_changed_transaction_ids(revenue, models, loaded_from).union(
        _get_changed_payment_ids(revenue, models, loaded_from)
    )
    restate_revenue(
        revenue,
        payments.read(),
        models,
        changed_ids,
        metadata | load_notes(models, ["ledger"]),
    )
    return union_by_name([payments.control_totals(), revenue.control_totals()])


def _filter_by_ids(df: DataFrame, id_col: ColumnOrName, ids: DataFrame) -> DataFrame:
    """Keep rows whose `id_col` is in `ids`, using a null-safe join. `ids` must be distinct."""
    return bloom_filtered_lookup(
        df, ids, {ids.columns[0]: id_col}, "inner", nulls_match=True
    )


def _get_changed_payment_ids(
    table: FactTable, models: Models, loaded_from: datetime
) -> DataFrame:
    """Return the payment IDs of newly loaded payments, settlements and transactions."""
    if FOLLOWS_FEED_KEY in table.stored.notes():
        raise ValueError(
            f"{table.fact.name} follows the document feed, which a load would undo"
        )
    return union_by_name(
        models.sources.read(name)
        .where(_is_new(table, name, loaded_from))
        .select(id_col)
        .toDF("id")
        for name, id_col in PAYMENT_ID_COLUMNS.items()
    )


def _get_changed_transaction_ids(
    table: FactTable, models: Models, loaded_from: datetime
) -> DataFrame:
    """Return the transaction IDs of newly loaded, in-scope ledger entries."""
    return models.entries.where(_is_new(table, "ledger", loaded_from)).select(
        "transactionid"
    )


def _is_new(table: FactTable, source: str, loaded_from: datetime) -> Column:
    watermark = F.lit(table.load_notes().get(f"{WATERMARK_PREFIX}{source}")).cast(
        "timestamp_ntz"
    )
    loaded_at = F.col("loadedat")
    return (
        (loaded_at >= timestamp_literal(loaded_from))
        | (loaded_at > watermark)
        | watermark.isNull()
    )


def _filter_loaded_before(
    models: Models, loaded_from: datetime, *table_names: str
) -> Models:
    is_before_cutoff = F.col("loadedat") < timestamp_literal(loaded_from)
    filtered_sources = {
        name: models.sources.read(name).where(is_before_cutoff) for name in table_names
    }
    return models.with_tables(**filtered_sources)


def _mark_refreshed(table: FactTable, affected_ids: DataFrame) -> DataFrame:
    refresh_flags = affected_ids.withColumn("refreshed", F.lit(True))
    flagged = lookup(
        table.read(), refresh_flags, affected_ids.columns, nulls_match=True
    )
    return flagged.withColumn("refreshed", is_true("refreshed"))
