"""Load the two manually maintained sheets, and flag rows that would drop or duplicate payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import blank_to_null
from tillbook.operators.joins import lookup, union_by_name
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.storage.workspace import resolve_output_folder


def validate_sheets(legal_entities: DataFrame, client_names: DataFrame) -> DataFrame:
    """Return each distinct key-value pair in both sheets with its count and validation status."""
    key_columns = ["sheet", "sourcename", "lookup_key"]
    sheets = [
        client_names.select(
            F.lit("client_names"),
            "sourcename",
            "manual_name",
            "registered_company_name",
        ),
        legal_entities.select(
            F.lit("legal_entities"), F.lit(None), "entityid", "entityname"
        ),
    ]
    distinct_df = (
        union_by_name(sheet.toDF(*key_columns, "lookup_value") for sheet in sheets)
        .groupBy(*key_columns, "lookup_value")
        .agg(F.count("*").alias("copies"))
    )
    values_per_key = distinct_df.groupBy(*key_columns).agg(F.count("*").alias("values"))
    status = (
        F.when(blank_to_null("lookup_key").isNull(), "no_key")
        .when(F.col("values") > 1, "conflict")
        .when(F.col("copies") > 1, "repeated")
        .when(blank_to_null("lookup_value").isNull(), "no_value")
        .otherwise("ok")
    )
    joined_df = lookup(distinct_df, values_per_key, key_columns, nulls_match=True)
    return joined_df.select(*distinct_df.columns, status.alias("verdict"))


def load_reference_sheets(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load `legal_entities.csv` and `client_names.csv`, and return a verdict on each distinct row.

    Each sheet replaces its published table whole. Flagged rows are kept: it is for the sheet's
    owner to mend them.
    """
    sheets = Sources(spark, source_dir, "csv")
    folder = resolve_output_folder(spark, target_dir)
    published_sheets = [
        PublishedTable(spark, f"{folder}/{name}").publish(sheets.read(name)).read()
        for name in ("legal_entities", "client_names")
    ]
    return validate_sheets(*published_sheets)
