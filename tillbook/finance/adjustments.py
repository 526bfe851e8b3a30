"""Resolve manual adjustments to the merchants and transactions they reference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import remarks
from tillbook.functions.columns import blank_to_null
from tillbook.operators.graph import find_roots
from tillbook.operators.joins import semi_join, lookup, union_by_name
from tillbook.operators.ledger import deduplicate_entries, lookup_adjustment_merchant
from tillbook.operators.ledger_scope import with_scope_verdict
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize

# Sources used to resolve an id, in order of precedence: kind -> (table, id column).
_MOVEMENT_SOURCES = {
    "payment": ("payments", "id"),
    "settlement": ("settlements", "transactionid"),
}
_BOOKING_SOURCES = {**_MOVEMENT_SOURCES, "ledger": ("ledger", "transactionid")}


def describe_adjustments(sources: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per adjustment, in scope or not, with the references in its remarks."""
    with_verdict = with_scope_verdict(
        sources.ledger.where(remarks.is_adjustment()), settings
    )
    merchant_ref = blank_to_null(remarks.extract_merchant_id())
    adjustments = materialize(
        deduplicate_entries(
            lookup_adjustment_merchant(with_verdict, sources.merchants),
            "transactionid",
            "createdat",
            merchant_ref.alias("named_merchantid"),
            blank_to_null(remarks.subtype()).alias("subtype"),
            blank_to_null(remarks.extract_payment_id()).alias("named_id"),
            F.when(merchant_ref.isNotNull(), F.col("merchantname")).alias(
                "merchantname"
            ),
            (F.col("verdict") == "kept").alias("in_scope"),
        )
    )
    kind = F.col("owner.kind")
    target = F.when(F.isnull("named_id"), "none").otherwise(
        F.coalesce(kind, F.lit("unknown"))
    )
    is_match = F.when(
        kind == "payment", F.col("owner.merchantid") == F.col("named_merchantid")
    )
    return _with_owner(adjustments, "named_id", sources, _BOOKING_SOURCES).select(
        *adjustments.drop("in_scope").columns,
        target.alias("target"),
        is_match.alias("merchant_agrees"),
        "in_scope",
    )


def trace_adjustments(sources: Sources) -> DataFrame:
    """Return the root and hop count for each transaction whose remarks reference another."""
    referenced_id = blank_to_null(remarks.extract_payment_id())
    edges = (
        sources.ledger.where(
            remarks.is_adjustment() & (referenced_id != F.col("transactionid"))
        )
        .groupBy(F.col("transactionid").alias("node"))
        .agg(F.min(referenced_id).alias("target"))
    )
    kind = F.when(F.isnull("root"), "cycle").otherwise(
        F.coalesce("owner.kind", F.lit("unknown"))
    )
    return _with_owner(find_roots(edges), "root", sources, _MOVEMENT_SOURCES).select(
        F.col("node").alias("transactionid"),
        F.col("root").alias("root_id"),
        "hops",
        kind.alias("root_kind"),
    )


def manual_adjustments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List manual adjustments with the referenced merchant and payment and a revenue scope flag."""
    return describe_adjustments(Sources(spark, source_dir), settings)


def adjustment_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace chains of adjustments back to the original payment or settlement."""
    return trace_adjustments(Sources(spark, source_dir))


def _with_owner(
    df: DataFrame,
    id_column: str,
    sources: Sources,
    id_sources: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add an `owner` struct with the `kind` and `merchantid` of the id's highest-priority match."""
    candidates = union_by_name(
        sources.read(table).select(
            F.col(column).alias(id_column),
            F.struct(
                F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), "merchantid"
            ).alias("owner"),
        )
        for rank, (kind, (table, column)) in enumerate(id_sources.items())
    )
    matched = semi_join(candidates, df, [id_column])
    return lookup(
        df, matched.groupBy(id_column).agg(F.min("owner").alias("owner")), [id_column]
    )
