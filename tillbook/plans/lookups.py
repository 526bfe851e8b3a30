"""Restate the published facts after changes to merchants, routes, sheets or rates.

These lookup tables have no update timestamps. Each fact therefore references, in the same commit
as its rows, a snapshot of the lookup tables it reflects. Changes are detected by diffing the
current tables against that snapshot.
"""

from collections.abc import Callable
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.functions import remarks
from tillbook.functions.columns import total
from tillbook.functions.times import day_of
from tillbook.operators.joins import semi_join, union_by_name
from tillbook.plans.feed import with_merged_feed
from tillbook.plans.models import Models
from tillbook.plans.publish import (
    PAYMENT_FACT,
    REVENUE_FACT,
    FactTable,
    publish_payments,
    publish_revenue,
)
from tillbook.plans.refresh import FOLLOWS_FEED_KEY, restate_payments, restate_revenue
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.schemas import LOOKUP_SOURCES, MODEL_SOURCES
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize, resolve_output_folder

_LOOKUP_SNAPSHOT_KEY = "lookups"
_PARTY_COLUMNS = ("client", "legal_entity", "vendor")


class LookupChanges:
    """The merchants and daily rates that differ between two versions of the lookup tables."""

    def __init__(self, kept: Models, current: Models) -> None:
        def diff_relation(get_relation: Callable[[Models], DataFrame]) -> DataFrame:
            before = get_relation(kept)
            after = get_relation(current)
            return materialize(before.exceptAll(after).union(after.exceptAll(before)))

        relation_getters = [
            lambda models: models.merchant_dimension,
            lambda models: models.sources.merchants.select("id", "merchantname"),
            lambda models: models.rates,
        ]
        self._models = current
        self._differences = map_concurrently(
            current.sources.spark, diff_relation, relation_getters
        )
        self._merchants, self._names, self._rates = self._differences

    def __bool__(self) -> bool:
        return not all(diff.isEmpty() for diff in self._differences)

    def payment_ids(self) -> DataFrame:
        """Return the IDs of payment fact rows affected by the changes."""
        movements = self._models.movements
        settings = self._models.settings
        currency_cols = {"sourcecurrency", f"{settings.exit_rate}currency"}
        repriced = [
            self._priced_anew(movements, currency_col) for currency_col in currency_cols
        ]
        return union_by_name(
            [semi_join(movements, self._merchants, ["merchantid"]), *repriced]
        ).select("id")

    def transaction_ids(self) -> DataFrame:
        """Return the IDs of revenue fact rows affected by the changes."""
        entries = self._models.entries
        adjustments = entries.where(remarks.is_adjustment())
        affected_adjustments = semi_join(
            adjustments, self._names, {"id": remarks.extract_merchant_id()}
        )
        ledger_transaction_ids = affected_adjustments.union(
            self._priced_anew(entries, "currency")
        ).select("transactionid")
        return ledger_transaction_ids.union(self.payment_ids())

    def _priced_anew(self, df: DataFrame, currency_col: str) -> DataFrame:
        join_keys = {"rate_currency": currency_col, "rate_day": day_of("createdat")}
        return semi_join(df, self._rates, join_keys)


def apply_lookup_changes(models: Models, target_dir: str) -> DataFrame:
    """Apply lookup table changes to both facts and return a before/after comparison.

    A fact that is missing or has no lookup snapshot gets a full build. The result has the row
    count and GBP total of both versions per model, month, client, legal entity and vendor.
    """
    spark = models.sources.spark
    models.sources.check(MODEL_SOURCES)
    payments = FactTable(spark, target_dir, PAYMENT_FACT)
    revenue = FactTable(spark, target_dir, REVENUE_FACT)
    versions = [
        _read_fact_values(table, "before")
        for table in (payments, revenue)
        if table.stored.exists()
    ]
    preserved_metadata = {}
    if FOLLOWS_FEED_KEY in payments.stored.notes():
        models, preserved_metadata = with_merged_feed(models, target_dir), {
            FOLLOWS_FEED_KEY: True
        }

    @cache
    def snapshot_lookups() -> dict:
        return preserved_metadata | {
            _LOOKUP_SNAPSHOT_KEY: _save_lookup_snapshot(models.sources, target_dir)
        }

    @cache
    def get_changes_since(kept: str) -> LookupChanges:
        return LookupChanges(
            Models.open(spark, f"{target_dir}/{kept}", models.settings), models
        )

    if not (snapshot_path := _get_lookup_snapshot(payments, models.settings)):
        publish_payments(models, payments, **snapshot_lookups())
    elif changes := get_changes_since(snapshot_path):
        restate_payments(payments, models, changes.payment_ids(), snapshot_lookups())

    if not (snapshot_path := _get_lookup_snapshot(revenue, models.settings)):
        publish_revenue(models, payments, revenue, **snapshot_lookups())
    elif changes := get_changes_since(snapshot_path):
        restate_revenue(
            revenue,
            payments.read(),
            models,
            changes.transaction_ids(),
            snapshot_lookups(),
        )

    versions += [_read_fact_values(table, "after") for table in (payments, revenue)]
    version_filters = {name: F.col("version") == name for name in ("before", "after")}
    row_counts = [
        F.count_if(condition).alias(f"rows_{name}")
        for name, condition in version_filters.items()
    ]
    gbp_totals = [
        total(F.when(condition, F.col("gbp"))).alias(f"gbp_{name}")
        for name, condition in version_filters.items()
    ]
    return (
        union_by_name(versions)
        .groupBy("model", "month", *_PARTY_COLUMNS)
        .agg(*row_counts, *gbp_totals)
    )


def restate_for_lookup_changes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restate both facts for merchant, route, sheet or rate changes; return before/after totals."""
    models = Models.open(spark, source_dir, settings)
    return apply_lookup_changes(models, resolve_output_folder(spark, target_dir))


def _get_lookup_snapshot(table: FactTable, settings: Settings) -> str | None:
    if snapshot_path := table.stored.notes().get(_LOOKUP_SNAPSHOT_KEY):
        table.check_settings(settings)
    return snapshot_path


def _save_lookup_snapshot(sources: Sources, target_dir: str) -> str:
    snapshot_path = f"kept_lookups/{uuid4().hex}"
    snapshot = Sources(sources.spark, f"{target_dir}/{snapshot_path}")
    map_concurrently(
        sources.spark,
        lambda table: sources.read(table).write.parquet(snapshot.path(table)),
        LOOKUP_SOURCES,
    )
    return snapshot_path


def _read_fact_values(table: FactTable, version: str) -> DataFrame:
    return table.stored.read().select(
        F.lit(table.fact.name).alias("model"),
        "month",
        *_PARTY_COLUMNS,
        F.lit(version).alias("version"),
        F.col(table.fact.value_column).alias("gbp"),
    )
