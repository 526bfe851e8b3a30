"""Aggregate transaction-level revenue by client and by dashboard dimension.

The transformations take `Models.transaction_revenue`, or the table published by
`revenue_fact_corrected`. Window functions run only over aggregates, never individual transactions.
The jobs read that table from the target directory if it is up to date, and publish reports there.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present, ratio
from tillbook.functions.times import month_of, quarter_of
from tillbook.plans.models import Models
from tillbook.plans.publish import get_current_transaction_revenue
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import resolve_output_folder

CUBE_DIMENSIONS = ("month", "legal_entity", "vendor", "transaction_type")


def aggregate_client_months(revenue: DataFrame) -> DataFrame:
    """Aggregate totals per client and month, with take rate and year-to-date net revenue."""
    ytd_window = Window.partitionBy("client", F.year("month")).orderBy("month")
    return (
        revenue.where(F.col("datetime").isNotNull())
        .groupBy("client", month_of("datetime").alias("month"))
        .agg(F.count("*").alias("transaction_count"), *_sum_measures())
        .withColumn("take_rate", ratio("net_gbp", "volume_gbp"))
        .withColumn("ytd_net_gbp", F.sum("net_gbp").over(ytd_window))
    )


def build_revenue_cube(revenue: DataFrame) -> DataFrame:
    """Aggregate over every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping ID, with a bit set for each omitted dimension. The cube expands its
    input 16 times, so the input is pre-aggregated by merchant and all dimensions.
    """
    pre_aggregated = (
        revenue.withColumn("month", month_of("datetime"))
        .groupBy(*CUBE_DIMENSIONS, "merchantid")
        .agg(F.count("*").alias("transaction_count"), *_sum_measures())
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.count_distinct("merchantid").alias("merchants"),
        *_sum_measures(),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def rank_clients(revenue: DataFrame, places: int) -> DataFrame:
    """Return the top `places` clients by profit per legal entity and quarter, with profit share."""
    net = F.col("net_gbp")
    rounded_net = F.round("net_gbp", 2)
    quarter_window = Window.partitionBy("legal_entity", "quarter")
    rank_window = quarter_window.orderBy(rounded_net.desc(), "client")
    total_net = F.sum(net).over(quarter_window)
    return (
        revenue.where(all_present("datetime", "client"))
        .groupBy("legal_entity", quarter_of("datetime").alias("quarter"), "client")
        .agg(F.sum(net).alias("net_gbp"))
        .where(rounded_net > 0)
        .select(
            "legal_entity",
            "quarter",
            F.row_number().over(rank_window).alias("place"),
            "client",
            net,
            (net / total_net).alias("share"),
            (F.sum(net).over(rank_window) / total_net).alias("cumulative_share"),
        )
        .where(F.col("place") <= places)
    )


def monthly_client_revenue(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each client's monthly volume, revenue, take rate and year-to-date net revenue."""
    revenue = get_current_transaction_revenue(
        Models.open(spark, source_dir, settings), target_dir
    )
    return _publish_report(
        aggregate_client_months(revenue), target_dir, "monthly_client_revenue"
    )


def revenue_cube(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish volume and revenue by every combination of month, entity, vendor and type."""
    output_dir = resolve_output_folder(spark, target_dir)
    revenue = get_current_transaction_revenue(
        Models.open(spark, source_dir, settings), output_dir
    )
    return _publish_report(build_revenue_cube(revenue), output_dir, "revenue_cube")


def top_clients(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    places: int = 10,
) -> DataFrame:
    """Report the most profitable clients and profit concentration per legal entity and quarter."""
    revenue = get_current_transaction_revenue(
        Models.open(spark, source_dir, settings), target_dir
    )
    return _publish_report(rank_clients(revenue, places), target_dir, "top_clients")


def _publish_report(
    report: DataFrame, target_dir: str | None, table_name: str
) -> DataFrame:
    if not target_dir:
        return report
    return (
        PublishedTable(report.sparkSession, f"{target_dir}/{table_name}")
        .publish(report)
        .read()
    )


def _sum_measures() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("volume_gbp", "gross_gbp", "cost_gbp", "net_gbp")
    ]
