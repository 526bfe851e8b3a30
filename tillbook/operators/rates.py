"""Daily exchange rates and currency conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_amount
from tillbook.functions.times import day_of
from tillbook.operators.joins import lookup
from tillbook.settings import DEFAULTS, Settings


def build_daily_rates(fx_rates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return final rates to the reporting currency, one row per `rate_currency` and `rate_day`.

    A `rate` is provisional until its `raw_rate` is populated; `exact_rate` is `rate` as a decimal.
    `quotes` counts the source rows, so that a duplicate rate fails the job that uses it instead of
    fanning out the join.
    """
    is_final = F.col("rawinverseamount").isNotNull()
    return (
        fx_rates.where(
            (F.col("basecurrency") == settings.reporting_currency) & is_final
        )
        .groupBy(
            F.col("targetcurrency").alias("rate_currency"),
            F.col("dateday").alias("rate_day"),
        )
        .agg(
            F.max("rate").cast("double").alias("rate"),
            F.max("rawinverseamount").cast("double").alias("raw_rate"),
            F.max("rate").alias("exact_rate"),
            F.count("*").alias("quotes"),
        )
    )


def with_daily_rate(
    rows: DataFrame,
    rates: DataFrame,
    currency: str,
    kinds: Sequence[str] = ("rate",),
    prefix: str = "",
) -> DataFrame:
    """Add the rate columns in `kinds`, with `prefix`, by joining on currency and `createdat` date.

    They are null on days without a rate, even for the reporting currency.
    """
    day = day_of("createdat")
    rate_lookup = rates.select(
        "rate_currency", "rate_day", "quotes", F.struct(*kinds).alias("_rates")
    )
    rate_cols = {
        f"{prefix}{kind}": _require_unique_rate(f"_rates.{kind}", currency, day)
        for kind in kinds
    }
    return (
        lookup(rows, rate_lookup, {"rate_currency": currency, "rate_day": day})
        .withColumns(rate_cols)
        .drop("_rates", "quotes")
    )


def with_latest_rate(
    rows: DataFrame, rates: DataFrame, currency: str, time: str = "createdat"
) -> DataFrame:
    """Add `rate` and `rate_day` from the currency's latest rate on or before the row's date.

    Rates are forward-filled, which turns the as-of join into two equi-joins against calendar-sized
    tables and avoids sorting the input rows.
    """
    valid_rates = rates.where(F.col("rate").isNotNull()).drop("raw_rate", "exact_rate")
    next_rate_day = F.lead("rate_day").over(
        Window.partitionBy("rate_currency").orderBy("rate_day")
    )
    filled_rates = (
        valid_rates.withColumn(
            "_until", F.coalesce(F.date_sub(next_rate_day, 1), "rate_day")
        )
        .withColumn(
            "_day",
            F.explode(F.sequence(F.unix_date("rate_day"), F.unix_date("_until"))),
        )
        .drop("_until")
    )
    last_rate_days = valid_rates.groupBy("rate_currency").agg(
        F.max("rate_day").alias("_last_day")
    )

    day = day_of(time)
    last_rate_day = F.col("_last_day")
    lookup_day = F.unix_date(F.when(day > last_rate_day, last_rate_day).otherwise(day))
    return (
        rows.transform(lookup, last_rate_days, {"rate_currency": currency})
        .transform(
            lookup, filled_rates, {"rate_currency": currency, "_day": lookup_day}
        )
        .withColumn("rate", _require_unique_rate("rate", currency, F.col("rate_day")))
        .drop("_last_day", "quotes")
    )


def convert_movements(
    movements: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `volume_gbp`, `deposit_amount_gbp` and `exit_amount_gbp`.

    A single join converts all three, unless `exit_rate` selects the target currency's rate.
    """
    with_rates = with_daily_rate(
        movements, rates, "sourcecurrency", ["rate", "raw_rate"]
    )
    exit_rate = F.col("raw_rate")
    if settings.exit_rate == "target":
        with_rates = with_daily_rate(
            with_rates, rates, "targetcurrency", prefix="target_"
        )
        exit_rate = F.col("target_rate")
    return with_rates.select(
        *movements.columns,
        (F.col("paid_amount") * F.col("rate")).alias("volume_gbp"),
        (F.col("source_amount") * F.col("rate")).alias("deposit_amount_gbp"),
        (F.col("target_amount") * exit_rate).alias("exit_amount_gbp"),
    )


def convert_ledger(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Parse `amount` as a number and add `amount_gbp`, using the rate on the entry's date."""
    return (
        with_daily_rate(
            ledger.withColumn("amount", to_amount("amount")), rates, "currency"
        )
        .withColumn("amount_gbp", F.col("amount") * F.col("rate"))
        .drop("rate")
    )


def with_payment_value_gbp(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `value_gbp`: the requested payment amount in GBP, regardless of status."""
    return (
        with_daily_rate(payments, rates, "sourcecurrency")
        .withColumn("value_gbp", to_amount("sourceamount") * F.col("rate"))
        .drop("rate")
    )


def _require_unique_rate(rate_col: str, currency: str, day: Column) -> Column:
    message = F.concat_ws(
        " ", F.lit("more than one daily rate for"), currency, day.cast("string")
    )
    return F.when(F.col("quotes") > 1, F.raise_error(message)).otherwise(
        F.col(rate_col)
    )
