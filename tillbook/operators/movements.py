"""Conform payments and settlements to a common movement schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_amount
from tillbook.functions.statuses import PAID_IN_FULL
from tillbook.functions.times import day_of
from tillbook.settings import DEFAULTS, Settings


def filter_merchant_prefix(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep rows whose merchant ID has the crypto merchant prefix."""
    return df.where(F.col("merchantid").startswith(settings.merchant_prefix))


def classify_payment_method(
    payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `payment_method`: "invoice", "direct" or null.

    Payments that predate subtypes were all direct.
    """
    legacy_method = F.when(
        day_of("createdat") <= F.lit(settings.legacy_direct_until), "direct"
    )
    method = F.coalesce("subtype", legacy_method)
    return payments.withColumn(
        "payment_method", F.when(method.isin("invoice", "direct"), method)
    )


def resolve_paid_amount(payments: DataFrame) -> DataFrame:
    """Add `paid_amount`, the amount actually paid, to classified payments.

    A direct payment counts in full regardless of status. The overpaid and underpaid amounts hold
    either the total or the difference, so the greater of that amount and `paidamount` is the total.
    """
    method = F.col("payment_method")
    status = F.col("status")
    is_paid_in_full = (method == "direct") | (
        (method == "invoice") & status.isin(*PAID_IN_FULL)
    )
    paid_amount = F.when(is_paid_in_full, to_amount("sourceamount"))
    for status_name in ("overpaid", "underpaid"):
        received_amount = F.greatest(
            to_amount(f"{status_name}amount"), to_amount("paidamount")
        )
        paid_amount = paid_amount.when(status == status_name, received_amount)
    return payments.withColumn("paid_amount", paid_amount.otherwise(0.0))


def conform_payments(payments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Map payments to the movement schema, preserving the case of `type` and `status`."""
    return resolve_paid_amount(classify_payment_method(payments, settings)).select(
        "id",
        "createdat",
        "type",
        "payment_method",
        "status",
        "paid_amount",
        to_amount("sourceamount").alias("source_amount"),
        "sourcecurrency",
        to_amount("targetamount").alias("target_amount"),
        "targetcurrency",
        "merchantid",
        "accountid",
    )


def conform_settlements(settlements: DataFrame) -> DataFrame:
    """Map settlements to the movement schema, keyed by the ID used in ledger and on-chain data.

    Settlements involve no currency exchange, so source and target share one amount and currency.
    """
    amount = to_amount("amount")
    currency = F.col("currency")
    return settlements.select(
        F.col("transactionid").alias("id"),
        "createdat",
        F.lit("settlement").alias("type"),
        F.lit("").alias("payment_method"),
        F.lower("internalstatus").alias("status"),
        amount.alias("paid_amount"),
        amount.alias("source_amount"),
        currency.alias("sourcecurrency"),
        amount.alias("target_amount"),
        currency.alias("targetcurrency"),
        "merchantid",
        "accountid",
    )


def union_movements(
    settlements: DataFrame, payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the settlements and payments of crypto merchants, keeping duplicate and null IDs."""
    movements = conform_settlements(settlements).unionByName(
        conform_payments(payments, settings)
    )
    return filter_merchant_prefix(movements, settings)
