"""Audits for FX rate and receiving wallet lookups that silently return missing or wrong values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present
from tillbook.functions.times import day_of
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.ledger_scope import filter_in_scope
from tillbook.operators.transactions import (
    filter_confirmed_transactions,
    filter_linked_transactions,
    join_destinations,
)
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources


def find_rate_gaps(
    movements: DataFrame,
    entries: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each currency and day with no usable FX rate, the reason and affected row counts."""
    required_rates = union_by_name(
        df.select(currency_col, day_of("createdat"), F.lit(kind)).toDF(
            "currency", "day", "kind"
        )
        for df, currency_col, kind in (
            (movements, "sourcecurrency", "movements"),
            (entries, "currency", "entries"),
        )
    )
    counts = required_rates.groupBy("currency", "day").agg(
        *[
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in ("movements", "entries")
        ]
    )
    quotes = fx_rates.where(F.col("basecurrency") == settings.reporting_currency)
    reason = (
        F.when(~all_present("currency", "day"), "no_key")
        .when(F.isnull("basecurrency"), "no_row")
        .when(F.isnull("rawinverseamount"), "provisional")
        .when(F.isnull("rate"), "no_rate")
    )
    return (
        lookup(counts, quotes, {"targetcurrency": "currency", "dateday": "day"})
        .select("currency", "day", reason.alias("reason"), "movements", "entries")
        .where(F.col("reason").isNotNull())
    )


def find_wallet_lookup_errors(
    transactions: DataFrame, destinations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rolled-up transactions whose wallet is missing or is not their first destination."""
    eligible = filter_linked_transactions(
        filter_confirmed_transactions(transactions, settings)
    )
    reported_wallets = destinations.withColumnRenamed("address", "reported_wallet")
    destination_summary = destinations.groupBy(
        F.col("_sdc_source_key__id").alias("_id")
    ).agg(
        F.count("*").alias("destination_count"),
        F.max(F.when(F.col("_sdc_level_0_id") == 0, F.col("address"))).alias(
            "first_wallet"
        ),
    )
    problem = (
        F.when(F.col("destination_count") == 0, "no_destinations")
        .when(F.isnull("has_position"), "no_position")
        .when(F.isnull("reported_wallet"), "null_address")
        .when(
            ~F.col("first_wallet").eqNullSafe(F.col("reported_wallet")), "other_wallet"
        )
    )
    return (
        join_destinations(
            eligible, reported_wallets.withColumn("has_position", F.lit(True))
        )
        .join(destination_summary, "_id", "left")
        .fillna({"destination_count": 0})
        .select(
            "_id",
            "paymentid",
            "__v",
            "destination_count",
            "reported_wallet",
            "first_wallet",
            problem.alias("problem"),
        )
        .where(F.col("problem").isNotNull())
    )


def audit_rate_coverage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report currencies and days that are missing a GBP rate required by the models."""
    models = Models.open(spark, source_dir, settings)
    entries = filter_in_scope(models.sources.ledger, settings)
    return find_rate_gaps(models.movements, entries, models.sources.fx_rates, settings)


def audit_wallet_lookup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report transactions whose wallet lookup returns no wallet or one other than the first.

    The lookup joins the destination's position to the transaction's version.
    """
    sources = Sources(spark, source_dir)
    return find_wallet_lookup_errors(
        sources.chain_transactions, sources.destinations, settings
    )
