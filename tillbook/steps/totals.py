"""Steps that compute revenue from classified ledger entries and the payment fact."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.operators import revenue_fact
from tillbook.plans.models import Models


def sum_ledger_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum bucket and local amounts per transaction, before any fan-out from the fact join."""
    return _aggregate_by_transaction(
        spark, source_dir, *revenue_fact.sum_ledger_amounts()
    )


def count_credits_and_debits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the credit and debit entries per transaction."""
    return _aggregate_by_transaction(
        spark, source_dir, *revenue_fact.count_ledger_sides()
    )


def get_first_ledger_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest ledger timestamp for each transaction."""
    return _aggregate_by_transaction(
        spark, source_dir, revenue_fact.first_ledger_time()
    )


def aggregate_transaction_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the currency labels and adjustment flag for each transaction."""
    return _aggregate_by_transaction(
        spark, source_dir, *revenue_fact.pick_group_labels()
    )


def reconcile_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join distinct fact rows and their counts to ledger totals, keeping unmatched rows."""
    models = Models.open(spark, source_dir)
    return revenue_fact.reconcile_ledger(models.payment_fact, models.detailed_entries)


def rollup_reconciled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up reconciled rows, counting ledger totals once per fact row.

    The result includes unpublished buckets.
    """
    return revenue_fact.rollup_reconciled(reconcile_ledger(spark, source_dir))


def coalesce_reconciled_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reported ID, timestamp, type and client for each reconciled row."""
    coalesced = revenue_fact.coalesce_reconciled_fields(
        reconcile_ledger(spark, source_dir)
    )
    return coalesced.select(
        "transactionid", "datetime", "transaction_type", "sub_type", "client"
    )


def compute_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute gross revenue, cost and net revenue for each reconciled row."""
    revenue = revenue_fact.compute_revenue(rollup_reconciled(spark, source_dir))
    metric_columns = ("gross_revenue_in_gbp", "cost_in_gbp", "net_revenue_in_gbp")
    return revenue.select("paymentid", "transactionid", *metric_columns)


def _aggregate_by_transaction(
    spark: SparkSession, source_dir: str, *aggs: Column
) -> DataFrame:
    return (
        Models.open(spark, source_dir)
        .detailed_entries.groupBy("transactionid")
        .agg(*aggs)
    )
