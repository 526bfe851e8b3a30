"""Audits for key uniqueness, referential integrity and join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present
from tillbook.operators.joins import union_by_name
from tillbook.operators.merchants import (
    join_client_names,
    join_legal_entities,
    join_routes,
    filter_merchant_name_mappings,
)
from tillbook.operators.transactions import rollup_marks
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources

UNIQUE_KEYS = (
    ("payments", ["id"]),
    ("settlements", ["id"]),
    ("settlements", ["transactionid"]),
    ("chain_transactions", ["_id"]),
    ("addresses", ["id"]),
    ("merchants", ["id"]),
    ("ledger", ["id"]),
    ("legal_entities", ["entityid"]),
    ("client_names", ["manual_name"]),
    ("destinations", ["_sdc_source_key__id", "_sdc_level_0_id"]),
    ("merchant_routes", ["_sdc_source_key_id", "vendor"]),
    ("fx_rates", ["dateday", "basecurrency", "targetcurrency"]),
)

# Maps each foreign key to its parent columns. A value must exist in at least one of them.
_MOVEMENT_IDS = ("payments.id", "settlements.transactionid")
FOREIGN_KEYS = {
    "payments.merchantid": ("merchants.id",),
    "settlements.merchantid": ("merchants.id",),
    "ledger.merchantid": ("merchants.id",),
    "merchant_routes._sdc_source_key_id": ("merchants.id",),
    "chain_transactions.paymentid": _MOVEMENT_IDS,
    "ledger.transactionid": _MOVEMENT_IDS,
    "chain_transactions.addressid": ("addresses.id",),
    "destinations._sdc_source_key__id": ("chain_transactions._id",),
    "merchants.issuerentityid": ("legal_entities.entityid",),
    "merchants.merchantname": ("client_names.manual_name",),
}


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return row counts per duplicate key, plus a single count for rows with a null key column."""
    has_key = all_present(*key_cols)
    counts = df.groupBy(
        *[F.when(has_key, F.col(name)).alias(name) for name in key_cols]
    ).count()
    return counts.where(~has_key | (F.col("count") > 1)).select(
        F.when(has_key, F.concat_ws("|", *key_cols)).alias("key_value"),
        F.when(has_key, "repeated").otherwise("null_key").alias("problem"),
        F.col("count").alias("row_count"),
    )


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count rows per non-null child key that has no parent. Each input must have one column."""
    tagged_dfs = [
        df.toDF("orphan_value").withColumn("is_parent", F.lit(is_parent))
        for df, is_parent in ((child_keys, False), (parent_keys, True))
    ]
    return (
        union_by_name(tagged_dfs)
        .groupBy("orphan_value")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
        )
        .where(F.isnotnull("orphan_value") & ~F.col("has_parent"))
        .drop("has_parent")
    )


def find_fanout_keys(movement_keys: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return movement keys that match multiple lookup rows. Each input must have one column."""
    matches = (
        lookup_keys.toDF("key_value")
        .groupBy("key_value")
        .agg(F.count("*").alias("matches"))
    )
    counts = (
        movement_keys.toDF("key_value")
        .groupBy("key_value")
        .agg(F.count("*").alias("movements"))
    )
    fanout_keys = matches.where(F.col("matches") > 1).join(counts, "key_value")
    return fanout_keys.withColumn(
        "extra_rows", F.col("movements") * (F.col("matches") - 1)
    )


def audit_unique_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report null and duplicate values for every key that the models assume is unique."""
    sources = _load_audit_sources(spark, source_dir, settings)
    return union_by_name(
        find_key_violations(sources.read(table), key_cols).select(
            F.lit(table if len(key_cols) > 1 else f"{table}.{key_cols[0]}").alias(
                "check_name"
            ),
            "*",
        )
        for table, key_cols in UNIQUE_KEYS
    )


def audit_foreign_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report orphaned values for every foreign key in the source tables."""
    sources = _load_audit_sources(spark, source_dir, settings)

    def read_keys(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return sources.read(table).select(F.col(column).alias("value"))

    return union_by_name(
        find_orphan_keys(
            read_keys(child), union_by_name(map(read_keys, parents))
        ).select(F.lit(child).alias("child"), "*")
        for child, parents in FOREIGN_KEYS.items()
    )


def audit_join_fanout(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report join keys where a lookup expected to match one row fans out the payment fact."""
    models = Models.open(spark, source_dir, settings)
    sources = models.sources
    merchants = models.sources.merchants
    rollup_keys = rollup_marks(sources.chain_transactions, sources.addresses, settings)
    mappings = filter_merchant_name_mappings(sources.client_names, settings)
    lookups = {
        "transactions": ("id", rollup_keys.withColumnRenamed("paymentid", "id")),
        "routes": ("merchantid", join_routes(merchants, sources.merchant_routes)),
        "entities": (
            "merchantid",
            join_legal_entities(merchants, sources.legal_entities),
        ),
        "client_names": ("merchantid", join_client_names(merchants, mappings)),
    }
    return union_by_name(
        find_fanout_keys(
            models.movements.select(join_key), lookup_df.select("id")
        ).select(F.lit(name).alias("lookup"), "*")
        for name, (join_key, lookup_df) in lookups.items()
    )


def _load_audit_sources(
    spark: SparkSession, source_dir: str, settings: Settings
) -> Sources:
    sources = Sources(spark, source_dir)
    return sources.with_tables(
        client_names=filter_merchant_name_mappings(sources.client_names, settings)
    )
