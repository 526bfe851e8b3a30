"""Maintain the state history (SCD Type 2) of each blockchain transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import semi_join
from tillbook.operators.ordered import Frame, Running, with_running_aggregates
from tillbook.sources.documents import parse_valid_documents
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import materialize, resolve_output_folder


def state_sightings(documents: DataFrame) -> DataFrame:
    """Keep one state per transaction and `updatedat`, by highest version and then delivery id."""
    latest = F.max(F.struct("__v", "deliveryid", "state")).alias("newest")
    return (
        documents.groupBy("_id", "updatedat")
        .agg(latest)
        .select("_id", "updatedat", "newest.*")
    )


def build_state_periods(observations: DataFrame) -> DataFrame:
    """Collapse consecutive identical states into periods, each valid until the next begins."""
    previous_state = Running(F.max, F.struct("updatedat", "state"), Frame.BEFORE)
    changes = with_running_aggregates(
        observations, ["_id"], ["updatedat"], before=previous_state
    ).where(F.isnull("before") | ~F.col("before.state").eqNullSafe(F.col("state")))
    periods = with_running_aggregates(
        changes.select("_id", "state", F.col("updatedat").alias("valid_from")),
        ["_id"],
        ["valid_from"],
        period_no=Running(F.sum, F.lit(1)),
        valid_to=Running(F.min, "valid_from", Frame.AFTER),
    )
    return periods.select(
        "_id",
        F.col("period_no").cast("int"),
        "state",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def extend_history(
    deliveries: DataFrame,
    history_table: PublishedTable,
    observations_table: PublishedTable,
) -> None:
    """Rebuild the periods of the transactions in a load from all their observations so far.

    A late-arriving version can split an existing period, so the periods alone are not enough.
    `observations_table` therefore keeps every reported state.
    """
    observations = materialize(state_sightings(parse_valid_documents(deliveries)))
    if observations_table.exists():
        existing_df = semi_join(observations_table.read(), observations, ["_id"])
        observations = materialize(
            state_sightings(observations.unionByName(existing_df))
        )
    history_table.upsert(build_state_periods(observations), key=["_id"])
    observations_table.upsert(observations, key=["_id"])


def transaction_state_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the feed into each transaction's state history, correcting for late-arriving data.

    Publishes `state_history` and returns it.
    """
    folder = resolve_output_folder(spark, target_dir)
    history_table = PublishedTable(spark, f"{folder}/state_history")
    observations_table = PublishedTable(spark, f"{folder}/state_sightings")
    sources = Sources(spark, source_dir).check(["transaction_documents"])
    extend_history(sources.transaction_documents, history_table, observations_table)
    return history_table.read()
