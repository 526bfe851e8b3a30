"""Jobs that run each operator on a full table in a corpus directory, with production settings.

The directory contains `<table>.parquet` for `documents` (doc_id, text), `labels` (doc_id, quality),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
Tokenizer files are in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import byte_bpe, neighbours, secret_scan, warc
from tillbook.llm.cluster import hint_shuffle_hash, settle
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.jaccard_join import near_duplicates
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.lm_scoring import cross_entropy_difference
from tillbook.llm.quality import QualityModel, train_quality_model
from tillbook.llm.token_counts import count_tokens
from tillbook.storage.workspace import resolve_output_folder

QUALITY_THRESHOLD = 0.3
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training; null if `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Train a quality classifier on `docs` using the corpus labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels")
    return train_quality_model(docs, labels.where(~is_held_out()))


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the smallest id in its component."""
    return near_duplicates(read_table(spark, corpus_dir, "documents"))


def archive_pages(
    spark: SparkSession, corpus_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    archive_dir = f"{resolve_output_folder(spark, target_dir)}/archives"
    warc.write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(
    spark: SparkSession,
    corpus_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context `limit`."""
    docs = read_table(spark, corpus_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def target_likeness(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target set."""
    labels = read_table(spark, corpus_dir, "labels")
    positives = (
        labels.where("quality = 1")
        .select("doc_id", F.lit(True).alias("is_good"))
        .distinct()
    )
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        docs.join(hint_shuffle_hash(positives), "doc_id", "left"), F.col("is_good")
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being good, predicted label and holdout flag."""
    docs = read_table(spark, corpus_dir, "documents")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = quality_model(docs, corpus_dir).score(docs)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def secret_findings(
    spark: SparkSession, corpus_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest for base kinds.

    The ledger is stored in the target directory, so later runs there scan only new texts.
    """
    ledger_dir = f"{resolve_output_folder(spark, target_dir)}/secret_ledger"
    scanned = secret_scan.scan_history(
        read_table(spark, corpus_dir, "documents"), ledger_dir
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        fields = ("kind", "start", "end")
        spans = F.transform(
            findings, lambda finding: F.concat_ws(":", *map(finding.getField, fields))
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_file = tokenizer_path(RANKS_FILE, tokenizer_dir)
    docs = read_table(spark, corpus_dir, "documents")
    ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode(docs, ranks_file, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, corpus_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    index = settle(neighbours.build_index(vectors))
    return neighbours.search(
        index, vectors.where(F.col("vec_id") % query_every == 0), k
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap by matched words and matched items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
