"""Load successive CSV exports of the ledger into one table with one row per entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import or_zero
from tillbook.operators.sieve import bloom_filtered_lookup
from tillbook.sources.csv_files import read_csv
from tillbook.sources.schemas import SCHEMAS
from tillbook.storage import files
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import materialize, resolve_output_folder


def merge_export(table: PublishedTable, export_name: str, export_df: DataFrame) -> None:
    """Merge one export into the table, skipping it if its name has already been loaded.

    The name is committed atomically with the rows, so the merge is idempotent. Rows are matched
    on id only, and only entries that already exist in the table are replaced.
    """
    loaded_exports = table.notes().get("exports", [])
    if export_name in loaded_exports:
        return
    non_null_id = F.coalesce(
        "id", F.raise_error(f"export {export_name} has a record without an id")
    )
    entries = export_df.groupBy(*export_df.columns).agg(F.count("*").alias("copies"))
    entries = entries.withColumn("id", non_null_id)
    metadata = {"exports": [*loaded_exports, export_name]}
    if not table.exists():
        table.publish(entries, notes=metadata)
        return
    ids = materialize(export_df.select("id").distinct())
    stored_counts = table.read().select("id", F.col("copies").alias("earlier"))
    matched_df = materialize(bloom_filtered_lookup(stored_counts, ids, ["id"], "inner"))
    copies = F.col("copies") + or_zero("earlier")
    entries = (
        bloom_filtered_lookup(entries, matched_df, ["id"])
        .withColumn("copies", copies)
        .drop("earlier")
    )
    table.insert(entries, key=["id"], remove=matched_df, notes=metadata)


def load_ledger_exports(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally load new ledger CSV exports from a folder, preserving their remarks.

    Each file or subfolder is one export, and names must sort chronologically. Publishes and
    returns `ledger`: one row per entry, with the number of times it was exported in `copies`.
    """
    exports = files.list_names(spark, source_dir)
    if not exports:
        raise FileNotFoundError(f"there are no exports in {source_dir}")
    table = PublishedTable(spark, f"{resolve_output_folder(spark, target_dir)}/ledger")
    for name in sorted(set(exports) - set(table.notes().get("exports", []))):
        merge_export(
            table, name, read_csv(spark, f"{source_dir}/{name}", SCHEMAS["ledger"])
        )
    return table.read()
