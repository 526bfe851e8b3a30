"""Streaming sinks that write to published tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import with_defaults
from tillbook.storage.published import CommitMetadata, PublishedTable

# Unless the session overrides these, keep state on disk in RocksDB and upload only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as "1 minute", for a job that runs until
            stopped. If None, the job processes all available input and then terminates.
        files_per_batch: Maximum number of files per source in each batch, or None for no limit.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamingTable:
    """A handle to a job's running queries. `read` returns the output as of the latest batch."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Any in-progress batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def for_each_batch(
    stream_df: DataFrame,
    table: PublishedTable,
    trigger_config: Pace,
    write_fn: Callable[[DataFrame, int], object],
    output_mode: str = "update",
) -> StreamingQuery:
    """Call `write_fn` with each batch and its ID. The last batch may be replayed after a restart.

    The checkpoint is stored in the table's folder so that the two are always moved together.
    """
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with with_defaults(stream_df.sparkSession, _STATE_SETTINGS):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{table.path}/checkpoint")
            .trigger(**trigger_options)
            .foreachBatch(write_fn)
            .start()
        )


def write_batch_once(
    table: PublishedTable, batch_id: int, write_fn: Callable[[CommitMetadata], object]
) -> None:
    """Call `write_fn` unless the batch is already committed to the table.

    `write_fn` must commit the metadata it receives for the write to be idempotent.
    """
    if table.notes().get("batch", -1) < batch_id:
        write_fn({"batch": batch_id})


def append_batches(
    stream_df: DataFrame,
    table: PublishedTable,
    trigger_config: Pace,
    transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Append a stateless stream to the table, applying `transform_fn` to each batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_once(
            table,
            batch_id,
            lambda metadata: table.append(transform_fn(batch_df), metadata),
        )

    return for_each_batch(stream_df, table, trigger_config, write_batch)


def upsert_batches(
    aggregated_df: DataFrame,
    table: PublishedTable,
    key: Sequence[str],
    trigger_config: Pace,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation. Replaying a batch is idempotent."""
    return for_each_batch(
        aggregated_df,
        table,
        trigger_config,
        lambda batch_df, _: table.upsert(batch_df, key),
    )
