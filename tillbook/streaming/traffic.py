"""Streaming payment traffic: sliding windows per currency, and payment bursts per account.

Both jobs use only payments that were loaded within `MAX_DELAY` of their creation, and write the
others to a quarantine table.
"""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.amounts import to_amount
from tillbook.functions.columns import is_true, total
from tillbook.functions.statuses import has_status, is_payout
from tillbook.functions.times import (
    interval_literal,
    from_event_time,
    timestamp_literal,
    period_number,
    to_event_time,
)
from tillbook.operators.joins import semi_join
from tillbook.sources.tables import Sources
from tillbook.storage.published import CommitMetadata, PublishedTable
from tillbook.storage.workspace import materialize
from tillbook.streaming.sinks import (
    AVAILABLE_NOW,
    StreamingTable,
    Pace,
    append_batches,
    for_each_batch,
    write_batch_once,
    upsert_batches,
)

MAX_DELAY = timedelta(hours=72)
BURST_GAP = timedelta(minutes=30)


def is_on_time() -> Column:
    """Whether a payment was loaded no earlier than it was created, and within `MAX_DELAY`."""
    loaded_at = F.col("loadedat")
    return is_true(
        F.col("createdat").between(loaded_at - interval_literal(MAX_DELAY), loaded_at)
    )


def stream_volume_windows(
    sources: Sources, target_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingTable:
    """Maintain `volume_windows`: traffic per currency in one-hour windows sliding every 15 minutes.

    Payments must arrive in `loadedat` order so that no on-time payment falls behind the watermark.
    The stream only retains state for the windows of the last three days.
    """
    payments = sources.stream("payments", pace.files_per_batch)
    windows = (
        payments.where(is_on_time())
        .withColumn("event_time", to_event_time("createdat"))
        .withWatermark("event_time", f"{MAX_DELAY.total_seconds():.0f} seconds")
        .groupBy(F.window("event_time", "1 hour", "15 minutes"), "sourcecurrency")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(has_status("failed", "expired")).alias("failed"),
            total(to_amount("sourceamount")).alias("requested"),
        )
        .select(from_event_time("window.start").alias("window_start"), "*")
        .drop("window")
    )
    table = PublishedTable(sources.spark, f"{target_dir}/volume_windows")
    query = upsert_batches(windows, table, ["window_start", "sourcecurrency"], pace)
    return StreamingTable([query, _set_aside(payments, table, pace)], table.read)


def stream_payment_bursts(
    sources: Sources, target_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingTable:
    """Maintain `payment_bursts`: per-account payment sessions with no gap over 30 minutes.

    A session window would emit a burst only three days after it ends, so each micro-batch is merged
    into the stored sessions immediately instead. Single-payment sessions are stored too, as they may
    later become bursts. Open sessions, which an on-time payment can still extend, are stored
    separately so that a batch reads only those. Use `read_bursts` to read the result.
    """
    payments = sources.stream("payments", pace.files_per_batch)
    table = PublishedTable(sources.spark, f"{target_dir}/payment_bursts")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_once(
            table,
            batch_id,
            lambda metadata: _update_sessions(batch_df, table, metadata),
        )

    valid_payments = payments.where(is_on_time() & F.col("accountid").isNotNull())
    queries = [
        for_each_batch(valid_payments, table, pace, write_batch),
        _set_aside(payments, table, pace),
    ]
    return StreamingTable(queries, lambda: read_bursts(table))


def read_bursts(table: PublishedTable) -> DataFrame:
    """Return multi-payment sessions: closed ones in the table and open ones its commit metadata references."""
    version = table.version()
    return (
        table.read(version)
        .unionByName(_read_open_sessions(table, version))
        .where(F.col("payments") > 1)
    )


def _read_open_sessions(table: PublishedTable, version: int | None = None) -> DataFrame:
    return table.spark.read.parquet(
        f"{table.path}/data/{table.notes(version)['open_runs']}"
    )


def _set_aside(
    payments: DataFrame, table: PublishedTable, pace: Pace
) -> StreamingQuery:
    quarantine_table = PublishedTable(table.spark, f"{table.path}_set_aside")
    return append_batches(payments.where(~is_on_time()), quarantine_table, pace)


def _update_sessions(
    payments: DataFrame, table: PublishedTable, metadata: CommitMetadata
) -> None:
    """Merge a batch of payments into the stored sessions, replacing the affected sessions."""
    # Payments in the same 30-minute bucket always share a session. Pre-aggregating caps each account
    # at 48 rows a day, regardless of its volume.
    sessions = (
        payments.groupBy(
            "accountid", period_number("createdat", BURST_GAP).alias("period")
        )
        .agg(
            F.min("createdat").alias("started_at"),
            F.max("createdat").alias("ended_at"),
            F.count("*").alias("payments"),
            F.count_if(is_payout()).alias("payouts"),
        )
        .drop("period")
    )
    min_created_at, max_loaded_at = payments.agg(
        F.min("createdat"), F.max("loadedat")
    ).first()
    closed_before = datetime.fromisoformat(
        table.notes().get("closed_before", "0001-01-01")
    )
    reopened = None
    if table.exists():
        sessions = sessions.unionByName(_read_open_sessions(table))
        # Only a payment that arrives out of `loadedat` order can reopen closed sessions.
        if min_created_at and min_created_at - BURST_GAP < closed_before:
            recent = table.read().where(
                F.col("ended_at") >= timestamp_literal(min_created_at - BURST_GAP)
            )
            reopened = materialize(semi_join(recent, payments, ["accountid"]))
            sessions = sessions.unionByName(reopened)
    if max_loaded_at:
        closed_before = max(closed_before, max_loaded_at - MAX_DELAY - BURST_GAP)

    sessions = materialize(_merge_sessions(sessions))
    is_closed = F.col("ended_at") < timestamp_literal(closed_before)
    open_sessions_dir = f"{table.version() + 1:010d}-open-{uuid4().hex}"
    sessions.where(~is_closed).write.parquet(f"{table.path}/data/{open_sessions_dir}")
    metadata = {
        **metadata,
        "open_runs": open_sessions_dir,
        "closed_before": closed_before.isoformat(),
    }
    table.upsert(
        sessions.where(is_closed), ["accountid", "started_at"], reopened, metadata
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("accountid").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause",
            F.col("started_at") > max_previous_end + interval_literal(BURST_GAP),
        )
        .withColumn("run", F.count_if("after_pause").over(account_window))
        .groupBy("accountid", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("payments").alias("payments"),
            F.sum("payouts").alias("payouts"),
        )
        .drop("run")
    )
