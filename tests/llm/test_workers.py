"""Tests for the memory usage of an executor's Python workers."""

import gc

import pyarrow as pa
from pyspark.sql import functions as F

from tillbook.llm import byte_bpe, jobs
from tillbook.llm.batches import SLICE_SIZE, map_column_batches, prepare_workers

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_buffer_size(texts: pa.Array) -> tuple:
        return ([texts.get_total_buffer_size()] * len(texts),)

    docs = spark.range(600, numPartitions=1).select(
        F.lpad("id", 50_000, "a ").alias("text")
    )
    sizes = [
        row.held
        for row in map_column_batches(
            docs, "text", get_buffer_size, "held long", []
        ).collect()
    ]
    assert len(sizes) == 600 and max(sizes) < 3 * SLICE_SIZE


def test_prepare_workers_preserves_configured_batch_size(spark, configure):
    configure({BATCH_BYTES_SETTING: "123456"})
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "123456"


def test_workers_do_not_retain_encoders_across_jobs(spark):
    def count_encoders(texts: pa.Array) -> tuple:
        gc.collect()
        return (
            [sum(type(obj) is byte_bpe.Encoder for obj in gc.get_objects())]
            * len(texts),
        )

    num_tasks = 2 * spark.sparkContext.defaultParallelism
    docs = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    assert (
        len(byte_bpe.encode(docs, jobs.tokenizer_path(jobs.RANKS_FILE)).collect())
        == num_tasks
    )
    assert {
        row.kept
        for row in map_column_batches(
            docs, "text", count_encoders, "kept long", []
        ).collect()
    } == {0}
