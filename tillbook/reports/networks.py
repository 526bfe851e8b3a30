"""Network fee margin, confirmation latency and transaction backlog per blockchain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present, is_true, ratio, total
from tillbook.functions.statuses import is_confirmed
from tillbook.functions.times import day_of, month_of, seconds_between, week_of
from tillbook.operators.ledger import type_sign
from tillbook.operators.ordered import Running, with_running_aggregates
from tillbook.operators.quantiles import count_where, percentile, rank_values
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources

_CHARGE_SIGNS = {"NETWORK_FEE": 1, "NETWORK_FEE_COVERAGE": 1, "NETWORK_FEE_REFUND": -1}
_COST_TYPE = "NETWORK_INTERNAL"


def compute_network_margins(
    entries: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare network fees charged with network costs incurred, per chain and week."""
    transaction_totals = (
        entries.where(F.col("entry_type").isin(*_CHARGE_SIGNS, _COST_TYPE))
        .where(F.col("createdat").isNotNull())
        .groupBy("transactionid", week_of("createdat").alias("week"))
        .agg(
            F.sum(type_sign(_CHARGE_SIGNS) * F.col("amount_gbp")).alias("charged"),
            F.sum("cost_gbp").alias("cost"),
        )
    )
    chains = (
        transactions.where(is_confirmed(settings))
        .groupBy(F.col("paymentid").alias("transactionid"))
        .agg(F.min("maincurrency").alias("chain"))
    )
    charged, cost = total("charged"), total("cost")
    return (
        transaction_totals.join(chains, "transactionid", "left")
        .groupBy("chain", "week")
        .agg(
            F.count("*").alias("transaction_count"),
            charged.alias("charged_gbp"),
            cost.alias("cost_gbp"),
            (charged - cost).alias("margin_gbp"),
            ratio(charged, cost).alias("recovery"),
        )
    )


def compute_confirmation_latency(
    payments: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact latency percentiles from payment creation to the first mined transfer."""
    transfer = F.struct("minedtimestamp", "_id", "maincurrency", "provider")
    first_mined = (
        transactions.where(is_confirmed(settings) & F.col("minedtimestamp").isNotNull())
        .groupBy(F.col("paymentid").alias("id"))
        .agg(F.min(transfer).alias("first"))
    )
    latency_seconds = F.greatest(
        seconds_between("createdat", "first.minedtimestamp"), F.lit(0.0)
    )
    latencies = (
        payments.where(F.col("createdat").isNotNull())
        .join(first_mined, "id")
        .select(
            "first.maincurrency",
            "first.provider",
            month_of("createdat").alias("month"),
            latency_seconds.alias("wait"),
        )
    )
    group_keys = ["maincurrency", "provider", "month"]
    return (
        rank_values(latencies, group_keys, "wait")
        .groupBy(*group_keys)
        .agg(
            F.sum("ties").alias("payments"),
            count_where(F.col("wait") > 3600).alias("over_an_hour"),
            *[
                percentile("wait", percent).alias(f"p{percent}_seconds")
                for percent in (50, 90, 99)
            ],
        )
    )


def compute_backlog_peaks(transactions: DataFrame) -> DataFrame:
    """Compute transaction arrivals and the peak backlog at any arrival, per chain and day.

    Uses a sweep line: each pending interval adds 1 at its start and subtracts 1 at its end.
    Transactions that are still pending have no end event.
    """
    is_pending = is_true(F.col("state") == "pending")
    intervals = transactions.where(all_present("createdat", "maincurrency")).where(
        is_pending | (F.col("updatedat") > F.col("createdat"))
    )
    endpoints = F.array("createdat", F.when(~is_pending, F.col("updatedat")))
    event_counts = (
        intervals.select("maincurrency", F.posexplode(endpoints).alias("ended", "at"))
        .where(F.col("at").isNotNull())
        .groupBy("maincurrency", "at")
        .agg(
            F.count_if(F.col("ended") == 0).alias("started"),
            F.sum("ended").alias("ended"),
        )
    )
    backlog = Running(F.sum, F.col("started") - F.col("ended"))
    return (
        with_running_aggregates(event_counts, ["maincurrency"], ["at"], waiting=backlog)
        .where(F.col("started") > 0)
        .groupBy("maincurrency", day_of("at").alias("day"))
        .agg(
            F.sum("started").alias("started"),
            F.max("waiting").alias("peak_waiting"),
            F.min(F.struct(-F.col("waiting"), "at"))["at"].alias("peak_at"),
        )
    )


def network_fee_margin(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare network fees charged to merchants with network costs, per blockchain and week."""
    models = Models.open(spark, source_dir, settings)
    return compute_network_margins(
        models.entries, models.sources.chain_transactions, settings
    )


def confirmation_latency(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report payment latency to the first mined transfer, per blockchain, provider and month."""
    sources = Sources(spark, source_dir)
    return compute_confirmation_latency(
        sources.payments, sources.chain_transactions, settings
    )


def pending_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the daily peak number of concurrently pending transactions per blockchain."""
    return compute_backlog_peaks(Sources(spark, source_dir).chain_transactions)
