"""Month-end trial balance of the full ledger, exported for accounting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_difference, to_exact_amount
from tillbook.functions.columns import all_present, total
from tillbook.functions.times import month_of
from tillbook.operators.ledger import deduplicate_entries, side_sign
from tillbook.sources.csv_files import csv_writer
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize, resolve_output_folder


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Compute credits, debits and opening and closing balances per merchant, currency and month."""
    entries = deduplicate_entries(
        ledger,
        "merchantid",
        "currency",
        month_of("createdat").alias("month"),
        side_sign(F.upper("debitcredit")).alias("side"),
        to_exact_amount("amount").alias("amount"),
    ).where(all_present("month", "side", "amount"))
    monthly_totals = entries.groupBy("merchantid", "currency", "month").agg(
        F.count("*").alias("entries"),
        total(F.when(F.col("side") > 0, F.col("amount"))).alias("credits"),
        total(F.when(F.col("side") < 0, F.col("amount"))).alias("debits"),
    )
    net_change = exact_difference("credits", "debits")
    closing = F.sum(net_change).over(
        Window.partitionBy("merchantid", "currency").orderBy("month")
    )
    return monthly_totals.withColumn("closing", closing).select(
        "merchantid",
        "currency",
        "month",
        "entries",
        exact_difference("closing", net_change).alias("opening"),
        "credits",
        "debits",
        "closing",
    )


def export_trial_balance(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the trial balance as CSV to `trial_balance/period=<year>-<month>`, and return it.

    Uses dynamic partition overwrite, so a rerun replaces only the months that it writes.
    """
    balances = materialize(
        trial_balance(Sources(spark, source_dir).check(["ledger"]).ledger)
    )
    by_period = (
        balances.withColumn("period", F.date_format("month", "yyyy-MM"))
        .hint("rebalance", "period")
        .sortWithinPartitions("period", "merchantid", "currency")
    )
    writer = (
        csv_writer(by_period)
        .partitionBy("period")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").save(
        f"{resolve_output_folder(spark, target_dir)}/trial_balance"
    )
    return balances
