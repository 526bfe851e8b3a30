"""Exchange rate effects on revenue, spreads and open currency positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_amount, to_exact_amount
from tillbook.functions.columns import all_present, or_zero, ratio
from tillbook.functions.times import day_of, month_of
from tillbook.operators.entry_types import ENTRY_TYPES, EXCHANGE
from tillbook.operators.joins import lookup
from tillbook.operators.ledger import deduplicate_entries, side_sign, type_sign
from tillbook.operators.ledger_scope import filter_in_scope
from tillbook.operators.rates import with_daily_rate, with_latest_rate
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.workspace import materialize


def value_at_latest_rate(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert deduplicated entries to GBP at the latest rate as of their date, with its age."""
    entries = deduplicate_entries(
        ledger, "currency", "createdat", to_amount("amount").alias("amount")
    )
    return with_latest_rate(entries, rates, "currency").select(
        "id",
        "currency",
        "createdat",
        "rate_day",
        F.datediff(day_of("createdat"), "rate_day").alias("rate_age_days"),
        (F.col("amount") * F.col("rate")).alias("amount_gbp"),
    )


def restate_at_prior_rates(
    entries: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum gross revenue by foreign currency and month, as booked and at prior-month mean rates."""
    sign = type_sign(
        {entry_type.name: entry_type.gross_sign for entry_type in ENTRY_TYPES}
    )
    is_foreign = F.col("currency") != settings.reporting_currency
    monthly_revenue = (
        entries.where(is_foreign & all_present(sign, "amount_gbp"))
        .groupBy("currency", month_of("createdat").alias("month"))
        .agg(
            F.sum(sign * F.col("amount")).alias("gross_units"),
            F.sum("gross_gbp").alias("gross_gbp"),
        )
    )
    prior_rates = rates.groupBy(
        F.col("rate_currency").alias("currency"),
        F.add_months(month_of("rate_day"), 1).alias("month"),
    ).agg(F.avg(F.col("rate").cast("double")).alias("prior_rate"))
    constant_gbp = F.col("gross_units") * F.col("prior_rate")
    return lookup(monthly_revenue, prior_rates, ["currency", "month"]).withColumns(
        {
            "constant_gbp": constant_gbp,
            "rate_effect_gbp": F.col("gross_gbp") - constant_gbp,
        }
    )


def compute_corridor_spreads(movements: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the spread on paid exchanges per currency pair and month.

    Source and target amounts are each converted to GBP at their own currency's daily rate.
    """
    exchanges = movements.where(
        (F.col("paid_amount") > 0)
        & (F.col("sourcecurrency") != F.col("targetcurrency"))
    )
    inflow = F.col("source_amount")
    outflow = F.col("target_amount")
    deposit_gbp = F.sum(inflow * F.col("rate"))
    exit_gbp = F.sum(outflow * F.col("target_rate"))
    return (
        exchanges.transform(
            with_daily_rate, rates, "sourcecurrency", ["rate", "raw_rate"]
        )
        .transform(with_daily_rate, rates, "targetcurrency", prefix="target_")
        .where(all_present(inflow, outflow, "rate", "target_rate"))
        .groupBy(
            "sourcecurrency", "targetcurrency", month_of("createdat").alias("month")
        )
        .agg(
            F.count("*").alias("movements"),
            deposit_gbp.alias("deposit_gbp"),
            exit_gbp.alias("exit_gbp"),
            (deposit_gbp - exit_gbp).alias("spread_gbp"),
            ratio(deposit_gbp - exit_gbp, deposit_gbp).alias("spread_share"),
            F.sum(outflow * F.col("raw_rate")).alias("published_exit_gbp"),
        )
    )


def compute_daily_positions(ledger: DataFrame) -> DataFrame:
    """Compute `net_flow` and `holding` from exchange legs per currency and day.

    Days without activity get a zero net flow and a forward-filled holding.
    """
    amount = to_exact_amount("amount")
    side = side_sign(F.upper("debitcredit"))
    legs = deduplicate_entries(
        ledger.where(F.upper("transactiontype") == EXCHANGE.name),
        "currency",
        day_of("createdat").alias("day"),
        F.when(side > 0, amount).when(side < 0, -amount).alias("flow"),
    ).dropna()
    daily_flows = materialize(
        legs.groupBy("currency", "day").agg(F.sum("flow").alias("flow"))
    )
    last_day = F.lit(daily_flows.agg(F.max("day")).first()[0]).cast("date")

    window = Window.partitionBy("currency").orderBy("day")
    fill_until = F.coalesce(F.date_sub(F.lead("day").over(window), 1), last_day)
    return (
        daily_flows.withColumns(
            {"holding": F.sum("flow").over(window), "idle_until": fill_until}
        )
        .withColumn(
            "idle", F.explode(F.sequence(F.lit(0), F.datediff("idle_until", "day")))
        )
        .select(
            "currency",
            F.date_add("day", "idle").alias("day"),
            or_zero(F.when(F.col("idle") == 0, F.col("flow"))).alias("net_flow"),
            "holding",
        )
    )


def mark_to_market(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each day's as-of `rate`, `value_gbp` and revaluation gain on the overnight position."""
    window = Window.partitionBy("currency").orderBy("day")
    rate = F.col("rate").cast("double")
    gain = F.lag("holding").over(window) * (rate - F.lag(rate).over(window))
    return with_latest_rate(positions, rates, "currency", time="day").select(
        *positions.columns,
        rate.alias("rate"),
        (F.col("holding") * rate).alias("value_gbp"),
        gain.alias("revaluation_gbp"),
    )


def ledger_at_latest_rate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value in-scope entries at the latest known rate, forward-filling missing daily rates."""
    models = Models.open(spark, source_dir, settings)
    return value_at_latest_rate(
        filter_in_scope(models.sources.ledger, settings), models.rates
    )


def constant_currency_revenue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate monthly gross revenue at prior-month mean rates to separate growth from FX moves."""
    models = Models.open(spark, source_dir, settings)
    return restate_at_prior_rates(models.entries, models.rates, settings)


def corridor_margins(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the FX spread per currency pair, with the published exit value for comparison."""
    models = Models.open(spark, source_dir, settings)
    return compute_corridor_spreads(models.movements, models.rates)


def fx_position_revaluation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mark open currency positions to market daily and report the unrealised gain."""
    models = Models.open(spark, source_dir, settings)
    positions = compute_daily_positions(
        filter_in_scope(models.sources.ledger, settings)
    )
    return mark_to_market(positions, models.rates)
