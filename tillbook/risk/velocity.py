"""Account activity metrics for the 24 hours preceding each payment.

A sliding window frame would re-aggregate a full day for every payment of a high-volume account.
Instead, the trailing 24 hours are split into the current day up to the payment's time and the
previous day after that time. Each payment emits two events: one on creation and one on expiry a day
later. Each metric is a running sum of creation events plus a reverse running sum of expiry events,
partitioned by account and day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present, or_zero
from tillbook.functions.times import day_of, interval_literal, seconds_between
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.ordered import Frame, Running, with_running_aggregates
from tillbook.operators.rates import with_payment_value_gbp
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings

_METRIC_COLUMNS = ("payments_24h", "value_24h_gbp", "currencies_24h")


def compute_trailing_activity(valued_payments: DataFrame) -> DataFrame:
    """Compute the account's 24-hour payment count, value and distinct currencies at each payment.

    Also returns the seconds since the account's previous payment.
    """
    payments = valued_payments.where(all_present("accountid", "createdat"))
    event_columns = [
        f"{event_type}_{name}"
        for event_type in ("new", "expiring")
        for name in _METRIC_COLUMNS
    ]
    events = (
        union_by_name(
            [
                *_build_payment_events(payments),
                *_build_currency_events(payments),
                _build_day_start_events(payments),
            ]
        )
        .groupBy("accountid", day_of("at").alias("day"), "at")
        .agg(
            *[F.sum(column).alias(column) for column in event_columns],
            F.max("earlier").alias("earlier"),
        )
    )
    paid_at = F.when(F.isnotnull("new_payments_24h"), F.col("at"))
    running_totals = with_running_aggregates(
        events,
        ["accountid", "day"],
        ["at"],
        earlier_today=Running(F.max, paid_at, Frame.BEFORE),
        earlier=Running(F.max, "earlier"),
        **{
            column: Running(
                F.sum,
                column,
                Frame.THROUGH if column.startswith("new") else Frame.AFTER,
            )
            for column in event_columns
        },
    )
    gap_seconds = seconds_between(F.coalesce("earlier_today", "earlier"), "createdat")
    return lookup(
        payments, running_totals, {"accountid": "accountid", "at": "createdat"}
    ).select(
        "id",
        "accountid",
        "createdat",
        *[
            (or_zero(f"new_{name}") + or_zero(f"expiring_{name}")).alias(name)
            for name in _METRIC_COLUMNS
        ],
        gap_seconds.alias("seconds_since_previous"),
    )


def account_velocity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report account activity in the 24 hours preceding each payment, for risk monitoring."""
    models = Models.open(spark, source_dir, settings)
    return compute_trailing_activity(
        with_payment_value_gbp(models.sources.payments, models.rates)
    )


def _build_payment_events(payments: DataFrame) -> list[DataFrame]:
    return [
        payments.select(
            "accountid",
            event_time.alias("at"),
            F.lit(1).alias(f"{event_type}_payments_24h"),
            F.col("value_gbp").alias(f"{event_type}_value_24h_gbp"),
        )
        for event_type, event_time in (
            ("new", F.col("createdat")),
            ("expiring", _add_one_day("createdat")),
        )
    ]


def _build_currency_events(payments: DataFrame) -> list[DataFrame]:
    """Build the start and expiry events for the distinct currency count.

    A currency counts from its first use of a day until 24 hours after that day's last use, or
    until its first use on a later day, whichever comes first.
    """
    daily_usage = _aggregate_active_days(
        payments.where(F.isnotnull("sourcecurrency")), "sourcecurrency"
    )
    currency_window = Window.partitionBy("accountid", "sourcecurrency").orderBy("day")
    expires_at = F.least(_add_one_day("last"), F.lead("first").over(currency_window))
    return [
        daily_usage.select(
            "accountid",
            event_time.alias("at"),
            F.lit(1).alias(f"{event_type}_currencies_24h"),
        )
        for event_type, event_time in (
            ("new", F.col("first")),
            ("expiring", expires_at),
        )
    ]


def _build_day_start_events(payments: DataFrame) -> DataFrame:
    """Emit an event at each day's first payment with the prior active day's last payment time."""
    previous_paid_at = F.lag("last").over(
        Window.partitionBy("accountid").orderBy("day")
    )
    return _aggregate_active_days(payments).select(
        "accountid", F.col("first").alias("at"), previous_paid_at.alias("earlier")
    )


def _aggregate_active_days(payments: DataFrame, *extra_keys: str) -> DataFrame:
    return payments.groupBy(
        "accountid", *extra_keys, day_of("createdat").alias("day")
    ).agg(F.min("createdat").alias("first"), F.max("createdat").alias("last"))


def _add_one_day(timestamp_column: str) -> Column:
    return F.col(timestamp_column) + interval_literal(timedelta(days=1))
