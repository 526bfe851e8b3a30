"""Detect invalid rows whose amounts would be silently excluded from reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.functions.amounts import is_numeric
from tillbook.functions.columns import all_of
from tillbook.operators.joins import lookup, union_by_name
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import resolve_output_folder

_BOOKING_COLUMNS = ("createdat", "merchantid", "transactionid", "amount", "currency")
REQUIRED_COLUMNS = {
    "payments": (
        "createdat",
        "merchantid",
        "sourceamount",
        "targetamount",
        "sourcecurrency",
        "targetcurrency",
    ),
    "settlements": _BOOKING_COLUMNS,
    "ledger": _BOOKING_COLUMNS,
}

_MONEY_COLUMN_SUFFIXES = ("amount", "currency")

# Matches a minus sign followed by a non-zero mantissa.
_NEGATIVE_NUMBER_PATTERN = r"\A *-[0.]*[1-9]"


def check_money_rows(
    df: DataFrame, required_columns: Sequence[str], fx_rates: DataFrame
) -> DataFrame:
    """Add a `problems` struct (one field per checked column) and `verdict` (sound or quarantined).

    Columns ending in "amount" must be non-negative numbers, and those ending in "currency" must
    hold a code that exists in the FX rate table.
    """
    known_currencies = fx_rates.select(F.col("targetcurrency").alias("code")).distinct()
    flagged_df = df
    for name in df.columns:
        if name.endswith("currency"):
            currency_flags = known_currencies.withColumn(f"_known_{name}", F.lit(True))
            flagged_df = lookup(flagged_df, currency_flags, {"code": name})

    checked_columns = [
        name
        for name in df.columns
        if name in required_columns or name.endswith(_MONEY_COLUMN_SUFFIXES)
    ]
    errors = F.struct(
        *[
            _validate_column(name, name in required_columns).alias(name)
            for name in checked_columns
        ]
    )
    is_valid = all_of(F.isnull(f"problems.{name}") for name in checked_columns)
    status = F.when(is_valid, "sound").otherwise("quarantined")
    return flagged_df.select(*df.columns, errors.alias("problems")).withColumn(
        "verdict", status
    )


def list_validation_errors(checked_df: DataFrame) -> DataFrame:
    """Return one row per `id` and invalid column of the quarantined rows, with the raw value."""
    error_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"problems.{name}").alias("problem"),
            F.col(name).cast("string").alias("raw_value"),
        )
        for name in checked_df.schema["problems"].dataType.names
    ]
    quarantined_df = checked_df.where(F.col("verdict") == "quarantined")
    return quarantined_df.select("id", F.inline(F.array(*error_structs))).where(
        F.isnotnull("problem")
    )


def validate_money_rows(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid payment, settlement and ledger rows, and list the errors per column.

    Publishes `checked_<source>` with the partitions `verdict=sound` and `verdict=quarantined`. Both
    are written in one pass and committed atomically, so they always add up to the source.
    """
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, target_dir)
    sources.check([*REQUIRED_COLUMNS, "fx_rates"])

    def validate_source(name: str) -> DataFrame:
        checked_df = check_money_rows(
            sources.read(name), REQUIRED_COLUMNS[name], sources.fx_rates
        )
        table = PublishedTable(spark, f"{folder}/checked_{name}").publish(
            checked_df, ["verdict"]
        )
        return list_validation_errors(table.read()).select(
            F.lit(name).alias("source_table"), "*"
        )

    return union_by_name(
        map_concurrently(spark, validate_source, REQUIRED_COLUMNS)
    ).distinct()


def _validate_column(name: str, required: bool) -> Column:
    value = F.col(name)
    error = F.when(value.isNull(), "missing" if required else None)
    if name.endswith("amount"):
        error = error.when(~is_numeric(value), "unreadable")
        return error.when(value.rlike(_NEGATIVE_NUMBER_PATTERN), "negative")
    if name.endswith("currency"):
        return error.when(F.isnull(f"_known_{name}"), "unknown_currency")
    return error
