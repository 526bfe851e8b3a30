"""Join payments to the blockchain confirmations that occur within an hour."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present
from tillbook.functions.statuses import is_confirmed
from tillbook.functions.times import interval_literal, period_number
from tillbook.operators.joins import anti_join, union_by_name
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.streaming.sinks import AVAILABLE_NOW, StreamingTable, Pace, for_each_batch


def stream_payment_confirmations(
    sources: Sources,
    target_dir: str,
    pace: Pace = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
    within: timedelta = timedelta(hours=1),
) -> StreamingTable:
    """Maintain `payment_confirmations`: payments left-joined to confirmations within the window.

    A stream-stream outer join would delay unconfirmed payments and drop late rows. Instead, each
    payment is emitted as unconfirmed immediately, and its first confirmation retracts that row.
    """
    payments = (
        sources.stream("payments", pace.files_per_batch)
        .where(F.col("createdat").isNotNull())
        .select(F.col("id").alias("paymentid"), "merchantid", "createdat")
    )
    confirmations = (
        sources.stream("chain_transactions", pace.files_per_batch)
        .where(is_confirmed(settings) & all_present("paymentid", "updatedat"))
        .select("paymentid", "_id", F.col("updatedat").alias("confirmed_at"))
    )
    updates = union_by_name(
        [_join_confirmations_within_window(payments, confirmations, within), payments]
    )
    table = PublishedTable(sources.spark, f"{target_dir}/payment_confirmations")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            _upsert_confirmations(batch_df, table)
        finally:
            batch_df.unpersist()

    return StreamingTable(
        [for_each_batch(updates, table, pace, write_batch, "append")], table.read
    )


def _join_confirmations_within_window(
    payments: DataFrame, confirmations: DataFrame, within: timedelta
) -> DataFrame:
    """Join on payment ID and time period to reduce skew from payments with many transfers."""
    created_at = F.col("createdat")
    start_period = period_number("createdat", within)
    confirmations = confirmations.withColumn(
        "period", period_number("confirmed_at", within)
    )
    return (
        payments.withColumn(
            "period", F.explode(F.array(start_period, start_period + 1))
        )
        .join(confirmations, ["paymentid", "period"])
        .where(
            F.col("confirmed_at").between(
                created_at, created_at + interval_literal(within)
            )
        )
        .select("paymentid", "_id", "merchantid", "createdat", "confirmed_at")
    )


def _upsert_confirmations(batch_df: DataFrame, table: PublishedTable) -> None:
    confirmed = batch_df.where(F.col("_id").isNotNull())
    unconfirmed = anti_join(batch_df.where(F.isnull("_id")), confirmed, ["paymentid"])
    retractions = confirmed.withColumn("_id", F.lit(None).cast("string"))
    table.upsert(
        confirmed.unionByName(unconfirmed), ["paymentid", "_id"], remove=retractions
    )
