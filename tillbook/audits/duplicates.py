"""Audits for duplicate ledger entries and transfers recorded under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present, is_true
from tillbook.functions.statuses import is_confirmed, is_incoming
from tillbook.functions.times import seconds_between
from tillbook.operators.joins import lookup
from tillbook.operators.ledger import deduplicate_entries
from tillbook.operators.ordered import Frame, Running, with_running_aggregates
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize

_DUPLICATE_KEY_COLUMNS = (
    "transactionid",
    "transactiontype",
    "amount",
    "currency",
    "debitcredit",
    "merchantid",
)


def find_duplicate_postings(ledger: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Return entries posted within `max_gap_seconds` of the previous entry with the same key.

    Each duplicate references the first entry in its sequence as `original_id`.
    """
    candidates = _find_duplicate_candidates(
        ledger.where(all_present("transactionid", "createdat"))
    )
    ordered = with_running_aggregates(
        deduplicate_entries(candidates, "createdat", *_DUPLICATE_KEY_COLUMNS),
        _DUPLICATE_KEY_COLUMNS,
        ["createdat", "id"],
        position=Running(F.sum, F.lit(1)),
        previous=Running(F.max, "createdat", Frame.BEFORE),
    )
    is_duplicate = is_true(seconds_between("previous", "createdat") <= max_gap_seconds)
    original = Running(F.max, F.when(~is_duplicate, F.struct("position", "id")))
    return (
        with_running_aggregates(
            ordered, _DUPLICATE_KEY_COLUMNS, ["position"], original=original
        )
        .where(is_duplicate)
        .select(
            "id",
            "transactionid",
            "createdat",
            F.col("original.id").alias("original_id"),
            (F.col("position") - F.col("original.position"))
            .cast("int")
            .alias("repeat_no"),
        )
    )


def find_reused_hashes(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize credited transfers that share a chain and hash, listing their payments.

    Hashes are compared case-insensitively.
    """
    is_credited = (
        is_confirmed(settings) & is_incoming() & all_present("txhash", "paymentid")
    )
    keys = ["maincurrency", "txhash"]
    transfers = transactions.where(is_credited).withColumn("txhash", F.lower("txhash"))
    reused_hashes = materialize(
        transfers.groupBy(*keys).count().where(F.col("count") > 1)
    )
    return (
        lookup(transfers, reused_hashes, keys, "left_semi", nulls_match=True)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("records"),
            F.sort_array(F.collect_set("paymentid")).alias("paymentids"),
            F.count_distinct("merchantid").alias("merchants"),
            F.min("createdat").alias("first_seen"),
            F.max("createdat").alias("last_seen"),
        )
    )


def duplicate_ledger_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ledger entries reposted under a new id within a minute of the previous posting."""
    return find_duplicate_postings(Sources(spark, source_dir).ledger)


def reused_transaction_hashes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return incoming blockchain transfers that were credited more than once."""
    return find_reused_hashes(Sources(spark, source_dir).chain_transactions, settings)


def _find_duplicate_candidates(entries: DataFrame) -> DataFrame:
    """Prefilter to the few entries whose key hash matches that of an entry with a different id."""
    key_hash = F.xxhash64(*_DUPLICATE_KEY_COLUMNS)
    id_hash = F.xxhash64("id")
    shared_hashes = (
        entries.groupBy(key_hash.alias("likeness"))
        .agg((F.min(id_hash) != F.max(id_hash)).alias("is_shared"))
        .where("is_shared")
    )
    return lookup(
        entries, materialize(shared_hashes), {"likeness": key_hash}, "left_semi"
    )
