"""Data freshness audit of the load lag between each source and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import day_of, seconds_between
from tillbook.operators.joins import union_by_name
from tillbook.operators.quantiles import count_where, median, rank_values
from tillbook.sources.tables import Sources

# For each replicated table, the column that records when a row was last written at the source.
SOURCE_TIME_COLUMNS = {
    "payments": "createdat",
    "settlements": "createdat",
    "chain_transactions": "updatedat",
    "ledger": "createdat",
}


def compute_load_lags(sources: Sources, late_after_seconds: int = 86_400) -> DataFrame:
    """Compute total and late row counts and exact median and max lag per table and load date."""
    lags = union_by_name(
        sources.read(table_name).select(
            F.lit(table_name).alias("source_table"),
            day_of("loadedat").alias("load_day"),
            F.col(time_col).alias("written"),
            seconds_between(time_col, "loadedat").alias("lag"),
        )
        for table_name, time_col in SOURCE_TIME_COLUMNS.items()
    )
    keys = ["source_table", "load_day"]
    return (
        rank_values(lags, keys, "lag", F.max("written").alias("written"))
        .groupBy(*keys)
        .agg(
            F.sum("ties").alias("row_count"),
            count_where(F.isnull("lag")).alias("undated_rows"),
            count_where(F.col("lag") > late_after_seconds).alias("late_rows"),
            median("lag").alias("median_lag"),
            F.max("lag").alias("max_lag"),
            F.max("written").alias("newest"),
        )
    )


def source_load_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each replicated source's daily freshness and count of rows over a day late."""
    return compute_load_lags(Sources(spark, source_dir))
