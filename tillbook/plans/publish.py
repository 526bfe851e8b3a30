"""Jobs that build the fact tables and publish them under `<target_dir>/<fact_name>`."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import concurrently
from tillbook.functions.times import month_of
from tillbook.operators.joins import union_by_name
from tillbook.operators.revenue_fact import reconcile_revenue
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.schemas import MODEL_SOURCES, PAYMENT_ID_COLUMNS
from tillbook.storage.published import CommitMetadata, PublishedTable
from tillbook.storage.workspace import resolve_output_folder

PAYMENT_SOURCES = tuple(name for name in MODEL_SOURCES if name != "ledger")

# Commit metadata key prefix for each source's watermark: the latest `loadedat` the fact includes.
WATERMARK_PREFIX = "loaded_through."


@dataclass(frozen=True)
class Fact:
    """A fact table's name and its ID, timestamp and measure columns."""

    name: str
    id_column: str
    time_column: str
    value_column: str


PAYMENT_FACT = Fact("payment_fact", "paymentid", "createdat", "volume_gbp")
REVENUE_FACT = Fact("revenue_fact", "transactionid", "datetime", "net_revenue_in_gbp")
CORRECTED_PAYMENT_FACT = Fact(
    "payment_fact_corrected", "paymentid", "createdat", "volume_gbp"
)
CORRECTED_REVENUE_FACT = Fact(
    "revenue_fact_corrected", "transactionid", "datetime", "net_gbp"
)


class FactTable:
    """A published fact table, partitioned by a derived `month` column."""

    def __init__(self, spark: SparkSession, target_dir: str | None, fact: Fact) -> None:
        self.fact = fact
        self.stored = PublishedTable(
            spark, f"{resolve_output_folder(spark, target_dir)}/{fact.name}"
        )

    def read(self) -> DataFrame:
        """Read the current version of the table, without the partition column."""
        return self.stored.read().drop("month")

    def publish(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table and return the published rows.

        Each task writes one file per month. Repartitioning by month first would produce fewer
        files, but would add a shuffle of the whole table when its rows are widest.
        """
        self.stored.publish(self._with_month(df), partition_by=["month"], notes=notes)
        return self.read()

    def is_built_from(self, fingerprint: str) -> bool:
        """Return whether the current version is a full build from inputs with this fingerprint."""
        return self.stored.notes().get("inputs") == fingerprint

    def load_notes(self) -> dict[str, str | None]:
        """Return the source watermarks from the commit metadata."""
        metadata = self.stored.notes()
        return {
            key: metadata[key] for key in metadata if key.startswith(WATERMARK_PREFIX)
        }

    def check_settings(self, settings: Settings) -> None:
        """Raise ValueError if the table was published with different settings."""
        if (published_settings := self.stored.notes().get("settings")) != repr(
            settings
        ):
            raise ValueError(
                f"{self.fact.name} was published with {published_settings or 'unknown settings'}; "
                "only a full build can change its settings"
            )

    def restate(self, ids: DataFrame, df: DataFrame, notes: CommitMetadata) -> None:
        """Upsert `df`, replacing all published rows whose ID is in `ids`."""
        key_cols = [self.fact.id_column]
        self.stored.upsert(
            self._with_month(df), key_cols, ids, notes={**notes, "inputs": None}
        )

    def control_totals(self) -> DataFrame:
        """Return the row count, distinct ID count, total value and null value count per month."""
        value_col = self.fact.value_column
        return (
            self.stored.read()
            .groupBy(F.lit(self.fact.name).alias("model"), "month")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(self.fact.id_column).alias("id_count"),
                F.sum(value_col).alias("total_gbp"),
                F.count_if(F.isnull(value_col)).alias("unvalued_rows"),
            )
        )

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month", month_of(self.fact.time_column))


def load_notes(models: Models, table_names: Iterable[str]) -> dict[str, str | None]:
    """Build the commit metadata that incremental refreshes need: settings and source watermarks."""
    load_times = union_by_name(
        models.sources.read(name).select(F.col("loadedat").alias(name))
        for name in table_names
    )
    latest_load_times = load_times.agg(
        *[F.max(name).cast("string") for name in load_times.columns]
    ).first()
    watermarks = {
        f"{WATERMARK_PREFIX}{name}": timestamp
        for name, timestamp in zip(load_times.columns, latest_load_times)
    }
    return {"settings": repr(models.settings), **watermarks}


def publish_payments(models: Models, table: FactTable, **notes: object) -> DataFrame:
    """Run a full build of the payment fact and return the published rows."""
    df, load_metadata = concurrently(
        models.sources.spark,
        lambda: models.payment_fact,
        lambda: load_notes(models, PAYMENT_ID_COLUMNS),
    )
    return table.publish(df, load_metadata | notes)


def publish_revenue(
    models: Models, payments: FactTable, table: FactTable, **notes: object
) -> DataFrame:
    """Run a full build of the revenue fact from the published payment fact and return it."""
    df, load_metadata = concurrently(
        models.sources.spark,
        lambda: reconcile_revenue(payments.read(), models.detailed_entries),
        lambda: load_notes(models, ["ledger"]),
    )
    return table.publish(df, payments.load_notes() | load_metadata | notes)


def ensure_facts_published(
    models: Models, output_dir: str
) -> tuple[FactTable, FactTable]:
    """Return both fact tables, building any that are missing and checking their settings match."""
    spark = models.sources.spark
    payments, revenue = (
        FactTable(spark, output_dir, fact) for fact in (PAYMENT_FACT, REVENUE_FACT)
    )
    if not payments.stored.exists():
        publish_payments(models, payments)
    payments.check_settings(models.settings)
    if not revenue.stored.exists():
        publish_revenue(models, payments, revenue)
    revenue.check_settings(models.settings)
    return payments, revenue


def get_current_transaction_revenue(
    models: Models, target_dir: str | None
) -> DataFrame:
    """Read the corrected revenue fact from `target_dir` if up to date; otherwise compute it."""
    if target_dir:
        table = FactTable(models.sources.spark, target_dir, CORRECTED_REVENUE_FACT)
        if table.is_built_from(_fingerprint_inputs(models, MODEL_SOURCES)):
            return table.read()
        models.sources.check(MODEL_SOURCES)
    return models.transaction_revenue


def payment_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every payment and settlement with its transactions, merchant and GBP values."""
    models = Models.open(spark, source_dir, settings)
    models.sources.check(PAYMENT_SOURCES)
    table = FactTable(spark, target_dir, PAYMENT_FACT)
    return publish_payments(
        models, table, inputs=_fingerprint_inputs(models, PAYMENT_SOURCES)
    )


def revenue_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish gross revenue, cost and net revenue by reconciling the payment fact with the ledger.

    The payment fact is read from the target directory, and is rebuilt there first if it is missing
    or stale.
    """
    models = Models.open(spark, source_dir, settings)
    output_dir = resolve_output_folder(spark, target_dir)
    models.sources.check(MODEL_SOURCES)
    payments = _ensure_current_payment_fact(models, output_dir)
    table = FactTable(spark, output_dir, REVENUE_FACT)
    return publish_revenue(
        models, payments, table, inputs=_fingerprint_revenue_inputs(models, payments)
    )


def build_reporting_models(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the sources, publish both facts in order, and return their monthly control totals.

    Each fact records a fingerprint of its source files, settings and upstream fact. A rerun,
    including a retry after a failure, rebuilds a fact only if its fingerprint differs.
    """
    models = Models.open(spark, source_dir, settings)
    models.sources.check(MODEL_SOURCES)

    output_dir = resolve_output_folder(spark, target_dir)
    payments = _ensure_current_payment_fact(models, output_dir)
    revenue = FactTable(spark, output_dir, REVENUE_FACT)
    if not revenue.is_built_from(
        fingerprint := _fingerprint_revenue_inputs(models, payments)
    ):
        publish_revenue(models, payments, revenue, inputs=fingerprint)
    return union_by_name(table.control_totals() for table in (payments, revenue))


def payment_fact_corrected(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish an additive payment fact with one row per movement.

    Exit amounts are converted at their own currency's rate.
    """
    models = Models.open(spark, source_dir, settings.corrected())
    models.sources.check(PAYMENT_SOURCES)
    return FactTable(spark, target_dir, CORRECTED_PAYMENT_FACT).publish(
        models.payment_fact
    )


def revenue_fact_corrected(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish revenue at transaction grain, attributing manual refunds to their payments."""
    models = Models.open(spark, source_dir, settings)
    models.sources.check(MODEL_SOURCES)
    metadata = {"inputs": _fingerprint_inputs(models, MODEL_SOURCES)}
    table = FactTable(spark, target_dir, CORRECTED_REVENUE_FACT)
    return table.publish(models.transaction_revenue, metadata)


def _ensure_current_payment_fact(models: Models, output_dir: str) -> FactTable:
    table = FactTable(models.sources.spark, output_dir, PAYMENT_FACT)
    if not table.is_built_from(
        fingerprint := _fingerprint_inputs(models, PAYMENT_SOURCES)
    ):
        publish_payments(models, table, inputs=fingerprint)
    return table


def _fingerprint_revenue_inputs(models: Models, payments: FactTable) -> str:
    return f"{payments.stored.version()} {_fingerprint_inputs(models, ['ledger'])}"


def _fingerprint_inputs(models: Models, table_names: Sequence[str]) -> str:
    payload = f"{models.sources.fingerprint(table_names)} {models.settings!r}"
    return hashlib.sha256(payload.encode()).hexdigest()
