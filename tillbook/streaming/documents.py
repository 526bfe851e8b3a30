"""Stream the document feed to track transaction state and alert on stuck transactions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import is_true
from tillbook.functions.times import interval_literal, timestamp_literal
from tillbook.operators.joins import anti_join
from tillbook.sources.documents import (
    VERSION_ORDER,
    parse_deliveries,
    rejected,
    parse_valid_documents,
)
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.streaming.sinks import (
    AVAILABLE_NOW,
    StreamingTable,
    Pace,
    append_batches,
    for_each_batch,
    write_batch_once,
    upsert_batches,
)


def stream_transaction_state(
    sources: Sources, target_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingTable:
    """Upsert the latest version of each blockchain transaction into `transaction_state`.

    An older version never overwrites a newer one, however late it arrives, which requires one small
    state row per transaction. Invalid deliveries are written to `transaction_state_rejects`.
    """
    feed = sources.stream("transaction_documents", pace.files_per_batch)
    state_fields = F.struct(
        "__v", "paymentid", "addressid", "txhash", "state", "updatedat"
    )
    latest_states = (
        parse_valid_documents(feed)
        .groupBy("_id")
        .agg(
            F.max_by(state_fields, F.struct(*VERSION_ORDER)).alias("newest"),
            F.count("*").alias("deliveries"),
            F.min("receivedat").alias("first_received"),
        )
        .select("_id", "newest.*", "deliveries", "first_received")
    )
    table = PublishedTable(sources.spark, f"{target_dir}/transaction_state")
    rejects = PublishedTable(sources.spark, f"{target_dir}/transaction_state_rejects")
    queries = [
        upsert_batches(latest_states, table, ["_id"], pace),
        append_batches(rejected(parse_deliveries(feed)), rejects, pace),
    ]
    return StreamingTable(queries, table.read)


def stream_stuck_transactions(
    sources: Sources,
    target_dir: str,
    pace: Pace = AVAILABLE_NOW,
    patience: timedelta = timedelta(hours=1),
) -> StreamingTable:
    """Append one alert to `stuck_transactions` per transaction pending longer than `patience`.

    The feed must arrive in `receivedat` order. Timeouts use event time: an alert fires once any
    delivery is received after the deadline, even if that transaction gets no further updates.
    """
    documents = parse_valid_documents(
        sources.stream("transaction_documents", pace.files_per_batch)
    )
    is_pending = F.col("state") == "pending"
    delivery = F.struct("receivedat", "deliveryid", "paymentid", "maincurrency")
    deadlines = (
        documents.groupBy("_id")
        .agg(
            F.min(F.when(is_pending, delivery)).alias("first"),
            F.min(F.when(~is_pending, F.col("receivedat"))).alias("resolved_at"),
            F.max("receivedat").alias("last_received"),
        )
        .select(
            "_id",
            "first.paymentid",
            "first.maincurrency",
            F.col("first.receivedat").alias("pending_since"),
            (F.col("first.receivedat") + interval_literal(patience)).alias("deadline"),
            "resolved_at",
            "last_received",
        )
    )
    alerts = PublishedTable(sources.spark, f"{target_dir}/stuck_transactions")
    watchlist = PublishedTable(
        sources.spark, f"{target_dir}/stuck_transactions_watchlist"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            _process_deadlines(batch_df, batch_id, alerts, watchlist)
        finally:
            batch_df.unpersist()

    return StreamingTable(
        [for_each_batch(deadlines, alerts, pace, write_batch)], alerts.read
    )


def _process_deadlines(
    batch_df: DataFrame,
    batch_id: int,
    alerts: PublishedTable,
    watchlist: PublishedTable,
) -> None:
    """Alert on deadlines that expire in this batch and keep unexpired ones on the watchlist.

    Deadlines that expired in an earlier batch are skipped, so redeliveries do not trigger alerts.
    """
    max_received_at = batch_df.agg(F.max("last_received")).first()[0]
    previous_time = datetime.fromisoformat(
        watchlist.notes().get("clock", datetime.min.isoformat())
    )
    current_time = max(previous_time, max_received_at or previous_time)

    deadline = F.col("deadline")
    is_unresolved = (deadline >= timestamp_literal(previous_time)) & ~is_true(
        F.col("resolved_at") <= deadline
    )
    pending = batch_df.where(is_unresolved).drop("resolved_at", "last_received")
    if watchlist.exists():
        pending = pending.unionByName(anti_join(watchlist.read(), batch_df, ["_id"]))

    expired = pending.where(deadline < timestamp_literal(current_time))
    unexpired = pending.where(deadline >= timestamp_literal(current_time))
    clock_metadata = {"clock": current_time.isoformat()}
    write_batch_once(
        alerts, batch_id, lambda metadata: alerts.append(expired, metadata)
    )
    write_batch_once(
        watchlist,
        batch_id,
        lambda metadata: watchlist.publish(unexpired, notes=clock_metadata | metadata),
    )
