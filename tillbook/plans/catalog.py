"""Build the fact tables from catalog tables and expose them as SQL views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.revenue_fact import reconcile_revenue
from tillbook.plans.models import Models
from tillbook.plans.publish import (
    PAYMENT_FACT,
    PAYMENT_SOURCES,
    REVENUE_FACT,
    FactTable,
    load_notes,
    publish_payments,
)
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.schemas import MODEL_SOURCES
from tillbook.sources.tables import Location, Sources
from tillbook.storage.workspace import resolve_output_folder

_REVENUE_SOURCES = ("ledger", "merchants", "fx_rates")

_VENDOR_MONTHS_SQL = """
    SELECT vendor, trunc(CAST(moment AS DATE), 'month') AS month,
        count(DISTINCT paymentid) AS payments,
        coalesce(sum(volume_gbp), 0) AS volume_gbp,
        coalesce(sum(gross_gbp), 0) AS gross_gbp,
        coalesce(sum(cost_gbp), 0) AS cost_gbp
    FROM (
        SELECT vendor, createdat, paymentid, volume_gbp, NULL, NULL FROM IDENTIFIER(:payments)
        UNION ALL
        SELECT vendor, datetime, NULL, NULL, gross_revenue_in_gbp, cost_in_gbp
        FROM IDENTIFIER(:revenue)
    ) AS facts (vendor, moment, paymentid, volume_gbp, gross_gbp, cost_gbp)
    GROUP BY ALL
"""


def publish_payment_fact_view(
    models: Models, target_dir: str, view_name: str = PAYMENT_FACT.name
) -> None:
    """Publish the payment fact and register it as a session-scoped view."""
    models.sources.check(PAYMENT_SOURCES)
    table = FactTable(models.sources.spark, target_dir, PAYMENT_FACT)
    publish_payments(models, table)
    table.stored.expose(view_name, without=["month"])


def publish_revenue_fact_view(
    models: Models,
    target_dir: str,
    view_name: str = REVENUE_FACT.name,
    payment_table: str = PAYMENT_FACT.name,
) -> None:
    """Publish the revenue fact from the table or view `payment_table` and register it as a view."""
    spark = models.sources.spark
    models.sources.check(_REVENUE_SOURCES)
    revenue = reconcile_revenue(spark.table(payment_table), models.detailed_entries)
    table = FactTable(spark, target_dir, REVENUE_FACT)
    table.publish(revenue, load_notes(models, ["ledger"]))
    table.stored.expose(view_name, without=["month"])


def query_monthly_vendor_totals(
    spark: SparkSession,
    payment_table: str = PAYMENT_FACT.name,
    revenue_table: str = REVENUE_FACT.name,
) -> DataFrame:
    """Query the named facts for payment count, volume, gross revenue and cost by vendor and month."""
    return spark.sql(
        _VENDOR_MONTHS_SQL, {"payments": payment_table, "revenue": revenue_table}
    )


def publish_and_report(
    spark: SparkSession,
    tables: Mapping[str, str | Location],
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish both facts from sources given by name or location; return monthly vendor totals."""
    models = Models(Sources.named(spark, tables).check(MODEL_SOURCES), settings)
    output_dir = resolve_output_folder(spark, target_dir)
    publish_payment_fact_view(models, output_dir)
    publish_revenue_fact_view(models, output_dir)
    return query_monthly_vendor_totals(spark)


def query_facts_by_name(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish both facts from catalog tables as SQL views and return monthly vendor totals.

    `source_dir` is the table name prefix, such as "replica." or "src_".
    """
    tables = {name: f"{source_dir}{name}" for name in MODEL_SOURCES}
    return publish_and_report(spark, tables, target_dir, settings)
