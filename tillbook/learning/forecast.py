"""Forecast each merchant's weekly payment count.

A forecast is an exponentially weighted mean of the merchant's past weeks, with inactive weeks
counted as zero. The decay rate is chosen by backtesting: each candidate forecasts the last weeks of
the history from the preceding weeks, and the one with the lowest total squared error is selected.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present, or_zero, total
from tillbook.functions.times import day_of
from tillbook.operators.joins import lookup
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize

HISTORY_WEEKS = 26

# The weight of a week relative to the following week. Ties go to the rate listed first.
_DECAY_RATES = (0.85, 0.7, 0.75, 0.8, 0.9)


def weekly_counts(payments: DataFrame, origin: date) -> DataFrame:
    """Count `payments` per merchant and active `week_no`; week 0 starts on `origin`."""
    week_no = F.floor(F.datediff(day_of("createdat"), F.lit(origin)) / 7).cast("int")
    return (
        payments.where(all_present("merchantid", "createdat"))
        .groupBy("merchantid", week_no.alias("week_no"))
        .agg(F.count("*").alias("payments"))
    )


def select_decay_rate(history: DataFrame, horizon: int) -> float:
    """Return the decay rate with the lowest backtest error over the last `horizon` weeks."""
    # For a flat forecast, squared error against the mean ranks rates the same as weekly errors do.
    actual_mean = (
        total(F.when(F.col("week_no") >= -horizon, F.col("payments"))) / horizon
    )
    squared_errors = {
        str(i): (_exponentially_weighted_mean(rate, -horizon) - actual_mean) ** 2
        for i, rate in enumerate(_DECAY_RATES)
    }
    merchant_errors = history.groupBy("merchantid").agg(
        *[squared_errors[name].alias(name) for name in squared_errors]
    )
    total_errors = merchant_errors.agg(*map(total, squared_errors)).first()
    return _DECAY_RATES[total_errors.index(min(total_errors))]


def forecast_weeks(payments: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Return weekly forecast and actual counts from `origin` for recently active merchants."""
    counts = materialize(weekly_counts(payments, origin))
    history = counts.where(F.col("week_no") < 0)
    forecasts = (
        history.where(F.col("week_no") >= -HISTORY_WEEKS)
        .groupBy("merchantid")
        .agg(
            _exponentially_weighted_mean(select_decay_rate(history, horizon), 0).alias(
                "forecast"
            )
        )
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    )
    return lookup(forecasts, counts, ["merchantid", "week_no"]).select(
        "merchantid",
        F.date_add(F.lit(origin), F.col("week_no") * 7).alias("week"),
        or_zero("payments").alias("actual"),
        "forecast",
    )


def volume_forecast(
    spark: SparkSession,
    source_dir: str,
    origin: date = date(2020, 11, 2),
    horizon: int = 8,
) -> DataFrame:
    """Forecast each merchant's weekly payment count from `origin` (a Monday), alongside actuals."""
    return forecast_weeks(Sources(spark, source_dir).payments, origin, horizon)


def _exponentially_weighted_mean(rate: float, as_of_week: int) -> Column:
    """Aggregate the `HISTORY_WEEKS` before `as_of_week` into an exponentially weighted mean."""
    age = as_of_week - 1 - F.col("week_no")
    weighted_count = F.when(
        age.between(0, HISTORY_WEEKS - 1), F.col("payments") * F.pow(F.lit(rate), age)
    )
    return total(weighted_count) / sum(rate**lag for lag in range(HISTORY_WEEKS))
