"""Month-over-month revenue changes, merchant cohorts and restatements of closed months.

Entries are pre-aggregated by month or day, so the date range bounds every window partition's size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import or_zero, total
from tillbook.functions.times import day_of, month_number, month_of
from tillbook.operators.joins import lookup, union_by_name
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.workspace import materialize

_BRIDGE_COLUMNS = ("opening", "new", "returned", "growth", "shrink", "lost", "closing")


def aggregate_merchant_months(entries: DataFrame) -> DataFrame:
    """Sum `gross` revenue and `cost` for each merchant and month with at least one entry."""
    return materialize(
        entries.where(F.col("createdat").isNotNull())
        .groupBy("merchantid", month_of("createdat").alias("month"))
        .agg(total("gross_gbp").alias("gross"), total("cost_gbp").alias("cost"))
    )


def build_revenue_bridge(merchant_months: DataFrame) -> DataFrame:
    """Return opening revenue, five change components and closing revenue per calendar month."""
    merchant_window = Window.partitionBy("merchantid").orderBy("month")
    month_index = month_number("month")
    gross = F.col("gross")
    monthly_changes = merchant_months.withColumns(
        {
            "since_last": month_index - F.lag(month_index).over(merchant_window),
            "until_next": F.lead(month_index).over(merchant_window) - month_index,
            "change": gross - F.lag(gross).over(merchant_window),
        }
    )
    months_since_last = F.col("since_last")
    change = F.col("change")
    this_month = monthly_changes.select(
        "month",
        F.when(months_since_last.isNull(), gross).alias("new"),
        F.when(months_since_last > 1, gross).alias("returned"),
        F.when((months_since_last == 1) & (change > 0), change).alias("growth"),
        F.when((months_since_last == 1) & (change < 0), change).alias("shrink"),
        gross.alias("closing"),
    )
    next_month = monthly_changes.select(
        F.add_months("month", 1).alias("month"),
        gross.alias("opening"),
        F.when(~F.col("until_next").eqNullSafe(1), -gross).alias("lost"),
    )
    monthly_totals = (
        union_by_name([this_month, next_month])
        .groupBy("month")
        .agg(*[F.sum(name).alias(name) for name in _BRIDGE_COLUMNS])
    )
    month_spine = (
        merchant_months.agg(
            F.min("month").alias("first"),
            (F.max(month_index) - F.min(month_index)).alias("span"),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "span")))
        .select(F.add_months("first", "offset").alias("month"))
    )
    return lookup(month_spine, monthly_totals, ["month"]).select(
        "month", *[or_zero(name).alias(f"{name}_gbp") for name in _BRIDGE_COLUMNS]
    )


def build_merchant_cohorts(merchant_months: DataFrame) -> DataFrame:
    """Compute retention and cumulative net revenue per merchant, by cohort and age in months."""
    last_month = F.lit(
        merchant_months.agg(F.max(month_number("month"))).first()[0]
    ).cast("int")
    cohort_age = month_number("month") - month_number("cohort")
    activity = (
        merchant_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("merchantid"))
        )
        .groupBy("cohort", cohort_age.alias("month_no"))
        .agg(
            F.count("*").alias("active"),
            (F.sum("gross") - F.sum("cost")).alias("net_gbp"),
        )
    )
    cohort_spine = activity.where(F.col("month_no") == 0).select(
        "cohort",
        F.explode(F.sequence(F.lit(0), last_month - month_number("cohort"))).alias(
            "month_no"
        ),
        F.col("active").alias("cohort_size"),
    )
    cohort_size = F.col("cohort_size")
    net = or_zero("net_gbp")
    cumulative_net = F.sum(net).over(Window.partitionBy("cohort").orderBy("month_no"))
    return lookup(cohort_spine, activity, ["cohort", "month_no"]).select(
        *cohort_spine.columns,
        or_zero("active").alias("active"),
        (or_zero("active") / cohort_size).alias("retention"),
        net.alias("net_gbp"),
        (cumulative_net / cohort_size).alias("lifetime_gbp"),
    )


def build_revenue_restatements(entries: DataFrame) -> DataFrame:
    """Return each month's net revenue as of month end and each later day that entries arrived."""
    month = month_of("createdat")
    as_of_date = F.greatest(day_of("loadedat"), F.last_day(month))
    cumulative_window = Window.partitionBy("month").orderBy("known_on")
    return (
        entries.where(F.col("createdat").isNotNull())
        .groupBy(month.alias("month"), as_of_date.alias("known_on"))
        .agg(
            F.count("*").alias("entries"),
            (total("gross_gbp") - total("cost_gbp")).alias("change_gbp"),
        )
        .withColumn("net_to_date_gbp", F.sum("change_gbp").over(cumulative_window))
        .withColumn("after_close", F.col("known_on") > F.last_day("month"))
    )


def revenue_bridge(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute monthly gross revenue changes to new, returning, existing and churned merchants."""
    return build_revenue_bridge(
        aggregate_merchant_months(Models.open(spark, source_dir, settings).entries)
    )


def merchant_cohorts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report merchant retention and lifetime net revenue, by first month in the ledger."""
    return build_merchant_cohorts(
        aggregate_merchant_months(Models.open(spark, source_dir, settings).entries)
    )


def revenue_restatements(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily changes to each closed month's net revenue caused by late-arriving entries."""
    return build_revenue_restatements(Models.open(spark, source_dir, settings).entries)
