"""Merchant running balances and FIFO allocation of receipts to outflows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_difference, to_exact_amount
from tillbook.functions.columns import all_present, or_zero
from tillbook.functions.statuses import COMPLETED, has_status, is_payout
from tillbook.functions.times import day_of
from tillbook.operators.ordered import Frame, Running, with_running_aggregates
from tillbook.sources.tables import Sources

_ACCOUNT_KEY = ("merchantid", "currency")
_FLOW_ORDER = ("createdat", "kind", "id")


def build_balance_flows(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Union completed receipts, payouts and settlements, each with a signed balance `delta`."""
    payout = is_payout()
    amount = to_exact_amount(
        F.when(payout, F.col("sourceamount")).otherwise(F.col("targetamount"))
    )
    currency = F.when(payout, F.col("sourcecurrency")).otherwise(
        F.col("targetcurrency")
    )
    payment_flows = payments.where(has_status(*COMPLETED)).select(
        F.when(payout, "payout").otherwise("receipt").alias("kind"),
        "id",
        "merchantid",
        currency.alias("currency"),
        "createdat",
        F.when(payout, -amount).otherwise(amount).alias("delta"),
    )
    settlement_flows = settlements.where(
        F.lower("internalstatus") == "completed"
    ).select(
        F.lit("settlement").alias("kind"),
        "id",
        *_ACCOUNT_KEY,
        "createdat",
        (-to_exact_amount("amount")).alias("delta"),
    )
    return payment_flows.unionByName(settlement_flows).where(
        all_present(*_ACCOUNT_KEY, "createdat", "delta")
    )


def add_running_balances(flows: DataFrame) -> DataFrame:
    """Add the running `balance` per merchant and currency, including the current flow."""
    return with_running_aggregates(
        flows, _ACCOUNT_KEY, _FLOW_ORDER, balance=Running(F.sum, "delta")
    )


def allocate_fifo(flows: DataFrame) -> DataFrame:
    """Allocate receipts to outflows in FIFO order, keeping unallocated amounts on either side.

    An account's cumulative receipts and cumulative outflows define interval boundaries (`cut`).
    Each interval between adjacent boundaries is one allocation, pairing the next receipt and the
    next outflow to end.
    """
    is_receipt = F.col("kind") == "receipt"
    delta = F.col("delta")
    eligible_flows = flows.where(F.when(is_receipt, delta > 0).otherwise(delta < 0))
    boundaries = with_running_aggregates(
        eligible_flows.withColumn("queue", is_receipt),
        [*_ACCOUNT_KEY, "queue"],
        _FLOW_ORDER,
        cut=Running(F.sum, F.abs(delta)),
    )
    flow = F.struct("cut", "kind", "id", day_of("createdat").alias("day"))
    intervals = with_running_aggregates(
        boundaries,
        _ACCOUNT_KEY,
        ["cut", "queue"],
        previous_cut=Running(F.max, "cut", Frame.BEFORE),
        receipt=Running(F.min, F.when(is_receipt, flow), Frame.ONWARD),
        outflow=Running(F.min, F.when(~is_receipt, flow), Frame.ONWARD),
    )
    return intervals.select(
        *_ACCOUNT_KEY,
        F.col("receipt.id").alias("receipt_id"),
        F.col("outflow.kind").alias("outflow_kind"),
        F.col("outflow.id").alias("outflow_id"),
        exact_difference("cut", or_zero("previous_cut")).alias("amount"),
        F.datediff("outflow.day", "receipt.day").alias("held_days"),
    ).where(F.col("amount") > 0)


def merchant_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each merchant's balance per currency after every receipt, payout and settlement."""
    sources = Sources(spark, source_dir)
    return add_running_balances(
        build_balance_flows(sources.payments, sources.settlements)
    )


def settlement_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate receipts to settlements and payouts in FIFO order and report unallocated amounts."""
    sources = Sources(spark, source_dir)
    return allocate_fifo(build_balance_flows(sources.payments, sources.settlements))
