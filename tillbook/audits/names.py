"""Fuzzy matching for merchants that fail the client-name lookup because of a typo."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present, or_zero
from tillbook.operators.joins import anti_join, lookup
from tillbook.operators.merchants import filter_merchant_name_mappings
from tillbook.operators.spelling import find_fuzzy_matches
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources


def suggest_names(
    merchants: DataFrame, mappings: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each unmapped merchant with its closest mapping, if any, and its payment count.

    Fuzzy matching ignores case and surrounding spaces. Ties go to the mapping that sorts first.
    """
    named_merchants = merchants.where(F.col("merchantname").isNotNull())
    unmapped = anti_join(
        named_merchants, mappings, {"manual_name": "merchantname"}
    ).select(
        F.col("id").alias("merchantid"),
        "merchantname",
        F.lower(F.trim("merchantname")).alias("typed"),
    )
    candidates = (
        mappings.where(all_present("manual_name", "registered_company_name"))
        .groupBy(F.lower(F.trim("manual_name")).alias("known"))
        .agg(F.min(F.struct("manual_name", "registered_company_name")).alias("mapping"))
    )
    best_matches = (
        find_fuzzy_matches(unmapped.select("typed"), candidates.select("known"))
        .transform(lookup, candidates, ["known"], "inner")
        .groupBy("typed")
        .agg(F.min(F.struct("distance", "mapping")).alias("nearest"))
    )
    payment_counts = payments.groupBy("merchantid").count()
    return (
        unmapped.transform(lookup, best_matches, ["typed"])
        .transform(lookup, payment_counts, ["merchantid"])
        .select(
            "merchantid",
            "merchantname",
            "nearest.mapping.*",
            "nearest.distance",
            or_zero("count").alias("payments"),
        )
    )


def client_name_suggestions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest the most likely client-name mapping for each unmapped merchant."""
    sources = Sources(spark, source_dir)
    mappings = filter_merchant_name_mappings(sources.client_names, settings)
    return suggest_names(sources.merchants, mappings, sources.payments)
