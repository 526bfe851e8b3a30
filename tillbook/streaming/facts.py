"""Streaming jobs for the payment fact, daily revenue and ledger reconciliation.

An entry can be redelivered or matched to its payment after an unbounded delay. These jobs therefore
set no watermark, and their on-disk state grows by one small row per ID.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.functions.columns import total
from tillbook.functions.times import day_of
from tillbook.operators.joins import semi_join, union_by_name
from tillbook.operators.ledger import classify_entries
from tillbook.operators.ledger_scope import filter_in_scope
from tillbook.operators.movements import union_movements
from tillbook.operators.payment_fact import enrich_movements
from tillbook.plans.models import Models
from tillbook.plans.publish import PAYMENT_SOURCES
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import materialize, make_scratch_folder
from tillbook.streaming.sinks import (
    AVAILABLE_NOW,
    StreamingTable,
    Pace,
    append_batches,
    upsert_batches,
)

_MOVEMENT_FEEDS = ("settlements", "payments")


def stream_payment_fact(
    sources: Sources,
    target_dir: str,
    pace: Pace = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
    bucket_rows: int = 100_000,
) -> StreamingTable:
    """Append payments and settlements to `live_payment_fact` as they arrive.

    All other tables are static snapshots, materialized once at startup. The rollup is partitioned
    into hash buckets of about `bucket_rows` rows, so each batch reads only the buckets it needs.
    """
    static_sources = [name for name in PAYMENT_SOURCES if name not in _MOVEMENT_FEEDS]
    models = Models(sources.check(static_sources), settings)
    static_dfs = (models.transaction_rollup, models.merchant_dimension, models.rates)
    rollup, dimension, rates = map_concurrently(sources.spark, materialize, static_dfs)
    num_buckets = F.lit(rollup.count() // bucket_rows + 1)
    path = f"{make_scratch_folder(sources.spark)}/rollup"
    rollup = rollup.withColumn("bucket", F.pmod(F.xxhash64("paymentid"), num_buckets))
    rollup.repartition("bucket").write.partitionBy("bucket").parquet(path)
    rollup = sources.spark.read.schema(rollup.schema).parquet(path)

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        bucket_ids = batch_df.agg(
            F.collect_set(F.pmod(F.xxhash64("id"), num_buckets))
        ).first()[0]
        batch_rollup = semi_join(
            rollup.where(F.col("bucket").isin(bucket_ids)),
            batch_df,
            {"id": "paymentid"},
        )
        return enrich_movements(batch_df, batch_rollup, dimension, rates, settings)

    table = PublishedTable(sources.spark, f"{target_dir}/live_payment_fact")
    query = append_batches(
        _read_movement_streams(sources, pace, settings), table, pace, enrich_batch
    )
    return StreamingTable([query], table.read)


def stream_daily_revenue(
    sources: Sources,
    target_dir: str,
    pace: Pace = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> StreamingTable:
    """Maintain `daily_revenue`, aggregating deduplicated entries by merchant and entry date."""
    rates = materialize(Models(sources.check(["fx_rates"]), settings).rates)
    gross = total("gross_gbp")
    cost = total("cost_gbp")
    daily_revenue = (
        classify_entries(
            sources.stream("ledger", pace.files_per_batch), rates, settings
        )
        .select("id", "merchantid", "createdat", "amount_gbp", "gross_gbp", "cost_gbp")
        .transform(_deduplicate_entries)
        .groupBy("merchantid", day_of("createdat").alias("day"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.isnull("amount_gbp")).alias("unvalued"),
            gross.alias("gross_gbp"),
            cost.alias("cost_gbp"),
            (gross - cost).alias("net_gbp"),
        )
    )
    table = PublishedTable(sources.spark, f"{target_dir}/daily_revenue")
    return StreamingTable(
        [upsert_batches(daily_revenue, table, ["merchantid", "day"], pace)], table.read
    )


def stream_ledger_matching(
    sources: Sources,
    target_dir: str,
    pace: Pace = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> StreamingTable:
    """Maintain `ledger_matching`: the movement-to-ledger match status of each transaction."""
    movements = (
        _read_movement_streams(sources, pace, settings)
        .where(F.col("id").isNotNull())
        .select("id", F.lit(1), "createdat")
        .toDF("transactionid", "movements", "movement_at")
    )
    entries = (
        filter_in_scope(sources.stream("ledger", pace.files_per_batch), settings)
        .select("id", "transactionid", "createdat")
        .transform(_deduplicate_entries)
        .select("transactionid", F.lit(1), "createdat")
        .toDF("transactionid", "entries", "ledger_at")
    )
    match_state = (
        F.when(F.col("entries") == 0, "movement_only")
        .when(F.col("movements") == 0, "ledger_only")
        .otherwise("matched")
    )
    transactions = (
        union_by_name([movements, entries])
        .groupBy("transactionid")
        .agg(
            *[F.count(column).alias(column) for column in ("movements", "entries")],
            *[F.min(column).alias(column) for column in ("movement_at", "ledger_at")],
        )
        .withColumn("match_state", match_state)
    )
    table = PublishedTable(sources.spark, f"{target_dir}/ledger_matching")
    return StreamingTable(
        [upsert_batches(transactions, table, ["transactionid"], pace)], table.read
    )


def _read_movement_streams(
    sources: Sources, pace: Pace, settings: Settings
) -> DataFrame:
    streams = (sources.stream(name, pace.files_per_batch) for name in _MOVEMENT_FEEDS)
    return union_movements(*streams, settings)


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate a stream of ledger entries by `id`.

    Streaming `dropDuplicates` shuffles every row, sending all duplicates of an entry to one task.
    To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["id"]), batch["id"]))

    return entries.mapInArrow(deduplicate_batches, entries.schema).dropDuplicates(
        ["id"]
    )
