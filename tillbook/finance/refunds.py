"""Match fee refunds to prior charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_difference, to_exact_amount
from tillbook.functions.columns import all_present, or_zero
from tillbook.operators.joins import semi_join, lookup, union_by_name
from tillbook.operators.ledger import deduplicate_entries
from tillbook.operators.ordered import Running, with_running_aggregates
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize

_FEE_TYPES = ("FEE", "NETWORK_FEE")
_REFUND_SUFFIX = "_REFUND"
_MATCH_KEY = ("transactionid", "currency", "fee")


def match_refunds(ledger: DataFrame) -> DataFrame:
    """Return each refund with the latest charge and the totals charged and refunded up to then."""

    def get_fee_entries(suffix: str) -> DataFrame:
        entry_type = F.upper("transactiontype")
        return (
            ledger.where(entry_type.isin([fee + suffix for fee in _FEE_TYPES]))
            .withColumn("fee", F.replace(entry_type, F.lit(_REFUND_SUFFIX)))
            .withColumn("amount", to_exact_amount("amount"))
            .where(all_present("transactionid", "currency", "createdat", "amount"))
        )

    columns = [*_MATCH_KEY, "createdat", "amount"]
    refunds = materialize(
        deduplicate_entries(get_fee_entries(_REFUND_SUFFIX), *columns)
    )
    charges = deduplicate_entries(
        semi_join(get_fee_entries(""), refunds, _MATCH_KEY), *columns
    )
    charges = charges.withColumn("charge", F.struct("createdat", "id"))

    # Aggregate by timestamp first so that tied entries count towards each other's running totals.
    per_timestamp = (
        union_by_name(
            [
                charges.withColumnRenamed("amount", "charged"),
                refunds.withColumnRenamed("amount", "refunded"),
            ]
        )
        .groupBy(*_MATCH_KEY, "createdat")
        .agg(
            F.max("charge").alias("charge"),
            F.sum("charged").alias("charged"),
            F.sum("refunded").alias("refunded"),
        )
    )
    running_totals = with_running_aggregates(
        per_timestamp,
        _MATCH_KEY,
        ["createdat"],
        charge=Running(F.max, "charge"),
        charged=Running(F.sum, or_zero("charged")),
        refunded=Running(F.sum, "refunded"),
    )
    return lookup(refunds, running_totals, [*_MATCH_KEY, "createdat"]).select(
        "id",
        "transactionid",
        "currency",
        "amount",
        F.col("charge.id").alias("charge_id"),
        "charged",
        "refunded",
        F.greatest(exact_difference("refunded", "charged"), F.lit(0)).alias("excess"),
    )


def refund_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each fee refund to the preceding charge and report over-refunded amounts."""
    return match_refunds(Sources(spark, source_dir).ledger)
