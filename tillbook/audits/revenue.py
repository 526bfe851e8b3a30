"""Audits for out-of-scope and double-counted revenue in the published fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.functions.statuses import is_confirmed, is_test_chain
from tillbook.functions.times import month_of
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.merchants import is_demo_client
from tillbook.operators.revenue_fact import reconcile_revenue
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.workspace import materialize


def summarize_out_of_scope_entries(
    entries: DataFrame,
    merchant_dim: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate other-product, demo-client and test-chain entries by reason, merchant and month."""
    demo_flags = _build_flag_lookup(
        merchant_dim.where(is_demo_client(settings)), "merchantid", "is_demo"
    )
    test_transactions = transactions.where(is_confirmed(settings) & is_test_chain())
    reason = (
        F.when(
            ~F.col("merchantid").startswith(settings.merchant_prefix), "other_product"
        )
        .when(F.col("is_demo"), "demo_client")
        .when(F.col("is_test"), "test_chain")
    )
    test_flags = _build_flag_lookup(test_transactions, "paymentid", "is_test")
    return (
        entries.transform(lookup, demo_flags, ["merchantid"])
        .transform(lookup, test_flags, {"paymentid": "transactionid"})
        .where(reason.isNotNull())
        .groupBy(
            reason.alias("reason"), "merchantid", month_of("createdat").alias("month")
        )
        .agg(
            F.count("*").alias("entries"),
            total("gross_gbp").alias("gross_gbp"),
            total("cost_gbp").alias("cost_gbp"),
        )
    )


def find_double_counted_revenue(
    payment_fact: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return ledger revenue and its overstatement for each transaction with multiple fact rows."""
    duplicates = (
        payment_fact.groupBy(F.col("paymentid").alias("transactionid"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("vendor").alias("vendors"),
            F.count_distinct("transaction_type").alias("transaction_types"),
        )
        .where(F.col("fact_rows") > 1)
    )
    ledger_totals = entries.groupBy("transactionid").agg(
        total("gross_gbp").alias("ledger_gross_gbp"),
        (total("gross_gbp") - total("cost_gbp")).alias("ledger_net_gbp"),
    )
    extra_rows = F.col("fact_rows") - 1
    return duplicates.join(ledger_totals, "transactionid").withColumns(
        {
            "overstated_gross_gbp": F.col("ledger_gross_gbp") * extra_rows,
            "overstated_net_gbp": F.col("ledger_net_gbp") * extra_rows,
        }
    )


def compare_figures(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return published and corrected totals and their difference per `month` and `figure`.

    Both inputs must have a `gbp` column.
    """
    published_total = total("published")
    corrected_total = total("corrected")
    inputs = {"published": published, "corrected": corrected}
    return (
        union_by_name(
            df.withColumnRenamed("gbp", label) for label, df in inputs.items()
        )
        .groupBy("month", "figure")
        .agg(
            published_total.alias("published_gbp"),
            corrected_total.alias("corrected_gbp"),
            (published_total - corrected_total).alias("overstated_gbp"),
        )
    )


def stray_revenue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report revenue in the fact table from other products, demo clients and test networks."""
    models = Models.open(spark, source_dir, settings)
    transactions = models.sources.chain_transactions
    return summarize_out_of_scope_entries(
        models.entries, models.merchant_dimension, transactions, settings
    )


def revenue_double_counting(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report revenue that is double-counted because of duplicate fact rows, per transaction."""
    models = Models.open(spark, source_dir, settings)
    return find_double_counted_revenue(models.lean_payment_fact, models.entries)


def correction_impact(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare published and corrected monthly volume, exit value, gross revenue and cost."""
    models = Models.open(spark, source_dir, settings)
    fact = materialize(models.payment_fact)
    revenue = reconcile_revenue(fact, models.detailed_entries)
    corrected_fact = Models(models.sources, settings.corrected()).lean_payment_fact

    payment_metrics = {"volume": "volume_gbp", "exit": "exit_amount_gbp"}
    published = [
        _aggregate_monthly(fact, "createdat", **payment_metrics),
        _aggregate_monthly(
            revenue, "datetime", gross="gross_revenue_in_gbp", cost="cost_in_gbp"
        ),
    ]
    corrected = [
        _aggregate_monthly(corrected_fact, "createdat", **payment_metrics),
        _aggregate_monthly(
            models.transaction_revenue, "datetime", gross="gross_gbp", cost="cost_gbp"
        ),
    ]
    return compare_figures(union_by_name(published), union_by_name(corrected))


def _aggregate_monthly(df: DataFrame, time: str, **metrics: str) -> DataFrame:
    sums = [F.sum(column).alias(metric) for metric, column in metrics.items()]
    monthly_totals = df.groupBy(month_of(time).alias("month")).agg(*sums)
    return monthly_totals.unpivot("month", list(metrics), "figure", "gbp")


def _build_flag_lookup(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    """Build a lookup of distinct keys with `flag_col` set to true.

    Materializing gives Spark its size, so a small lookup is broadcast to avoid a ledger shuffle.
    """
    return materialize(df.select(key_col, F.lit(True).alias(flag_col)).distinct())
