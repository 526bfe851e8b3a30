"""Monetary-unit sampling of revenue entries for audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.amounts import to_exact_amount, try_exact_amount
from tillbook.operators.entry_types import ENTRY_TYPES
from tillbook.operators.ledger import deduplicate_entries
from tillbook.operators.ledger_scope import filter_in_scope
from tillbook.operators.ordered import Running, with_running_aggregates
from tillbook.operators.rates import with_daily_rate
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings


def revenue_in_pence(
    ledger: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated gross revenue entries with their absolute value in whole `pence`.

    The job fails if a value in pence overflows a 64-bit integer.
    """
    is_revenue = F.upper("transactiontype").isin(
        [t.name for t in ENTRY_TYPES if t.gross_sign]
    )
    entries = filter_in_scope(ledger, settings).where(is_revenue)
    with_rates = with_daily_rate(entries, rates, "currency", ["exact_rate"])
    rate = F.abs("exact_rate")
    abs_amount = F.abs(try_exact_amount("amount", DecimalType(36, 18)))
    pence = F.coalesce(
        _rounded_pence(F.col("ordinary"), rate),
        F.when(rate.isNotNull(), _large_amount_pence(rate)),
    )
    with_amounts = with_rates.withColumn("ordinary", abs_amount)
    return deduplicate_entries(
        with_amounts, "transactionid", pence.alias("pence")
    ).dropna()


def monetary_unit_sample(
    entries: DataFrame, interval: int, first_point: int
) -> DataFrame:
    """Select entries whose cumulative pence range, ordered by id, contains a sample point."""
    if not 0 < first_point <= interval:
        raise ValueError("the first sample point must lie within the first interval")

    def count_points(pence: Column) -> Column:
        return F.call_function("div", pence + (interval - first_point), F.lit(interval))

    cumulative = F.col("cumulative_pence")
    return (
        with_running_aggregates(
            entries, [], ["id"], cumulative_pence=Running(F.sum, "pence")
        )
        .withColumn(
            "hits", count_points(cumulative) - count_points(cumulative - F.col("pence"))
        )
        .where(F.col("hits") > 0)
    )


def ledger_audit_sample(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    interval_pence: int = 50_000,
    first_point_pence: int = 25_000,
) -> DataFrame:
    """Draw a deterministic audit sample of revenue entries, weighted by amount."""
    models = Models.open(spark, source_dir, settings)
    entries = revenue_in_pence(models.sources.ledger, models.rates, settings)
    return monetary_unit_sample(entries, interval_pence, first_point_pence)


def _rounded_pence(amount: Column, rate: Column) -> Column:
    """Return the exact product `amount * rate` in pence, rounded half-up.

    The product exceeds the maximum decimal precision, so the integer and fractional parts are
    multiplied separately. Truncating the fractional product to the scale of the integer product
    cannot move the sum across a half-penny rounding boundary.
    """
    integer_part = F.floor(amount).cast(DecimalType(18, 0))
    fraction = (amount - integer_part).cast(DecimalType(18, 18))
    pounds = integer_part * rate + F.floor(fraction * rate, F.lit(10))
    return (F.round(pounds, 2) * 100).cast("bigint")


def _large_amount_pence(rate: Column) -> Column:
    """Convert an `amount` of 10^18 or more to pence, rounded half-up.

    Multiples of 10^10 convert to whole pounds, so only the remainder needs rounding.
    """
    amount = F.abs(to_exact_amount("amount", DecimalType(37, 10)))
    remainder = amount % F.lit(10**10).cast(DecimalType(11, 0))
    pounds = (amount - remainder).cast(DecimalType(27, 0)) * rate
    return pounds.cast("bigint") * 100 + _rounded_pence(remainder, rate)
