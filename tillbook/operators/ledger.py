"""Convert profit-and-loss entries to GBP and classify them as revenue or cost."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import remarks
from tillbook.functions.columns import blank_to_null
from tillbook.operators.entry_types import BUCKETS, ENTRY_TYPES, EXCHANGE
from tillbook.operators.joins import lookup
from tillbook.operators.ledger_scope import filter_in_scope
from tillbook.operators.rates import convert_ledger
from tillbook.settings import DEFAULTS, Settings

VALUED_COLUMNS = (
    "id",
    "transactionid",
    "createdat",
    "entry_type",
    "amount",
    "currency",
    "debitcredit",
    "merchantid",
    "accountid",
    "amount_gbp",
    "credit_currency",
    "debit_currency",
    "subtype",
    "paymentid",
    "pl_type",
    "merchantname",
)
ENTRY_COLUMNS = (
    *VALUED_COLUMNS,
    *BUCKETS,
    "gross_gbp",
    "cost_gbp",
    "gross_revenue_local",
    "cost_local",
    "credit_entries",
    "debit_entries",
)


def deduplicate_entries(ledger: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `id` and the given columns, dropping duplicates left by repeated ledger loads.

    Duplicates are identical in every column, so a hash aggregation over just these is sufficient.
    """
    return ledger.select("id", *columns).distinct()


def side_sign(side: Column) -> Column:
    """Return 1 for "CREDIT", -1 for "DEBIT" and null otherwise."""
    return F.when(side == "CREDIT", 1).when(side == "DEBIT", -1)


def type_sign(signs: Mapping[str, int]) -> Column:
    """Map `entry_type` to its sign in `signs`, or null if the type is missing or maps to 0."""
    positive, negative = (
        [name for name in signs if signs[name] == sign] for sign in (1, -1)
    )
    entry_type = F.col("entry_type")
    return F.when(entry_type.isin(positive), 1).when(entry_type.isin(negative), -1)


def sum_gross_buckets() -> Column:
    """Sum the signed revenue bucket columns into GBP gross revenue; null if any of them is null."""
    terms = (
        kind.gross_sign * F.col(kind.bucket) for kind in ENTRY_TYPES if kind.gross_sign
    )
    return reduce(operator.add, terms)


def sum_cost_buckets() -> Column:
    """Sum the cost bucket columns into the total cost in GBP."""
    return reduce(
        operator.add, (F.col(kind.bucket) for kind in ENTRY_TYPES if kind.is_cost)
    )


def split_currency_by_side(ledger: DataFrame) -> DataFrame:
    """Add `credit_currency` and `debit_currency`; both are null unless the side is uppercase."""
    side = F.col("debitcredit")
    currency = F.col("currency")
    return ledger.withColumns(
        {
            f"{name}_currency": F.when(side == name.upper(), currency)
            for name in ("credit", "debit")
        }
    )


def flag_entry_sides(ledger: DataFrame) -> DataFrame:
    """Add 0/1 flags `credit_entries` and `debit_entries`, matching the side case-insensitively."""
    side = F.upper("debitcredit")
    return ledger.withColumns(
        {
            "credit_entries": side.eqNullSafe("CREDIT").cast("int"),
            "debit_entries": side.eqNullSafe("DEBIT").cast("int"),
        }
    )


def parse_adjustment_remarks(ledger: DataFrame) -> DataFrame:
    """Add `named_merchantid`, `subtype` and `paymentid`, parsed from the remarks."""
    return ledger.withColumns(
        {
            "named_merchantid": remarks.extract_merchant_id(),
            "subtype": remarks.subtype(),
            "paymentid": remarks.extract_payment_id(),
        }
    )


def flag_adjustments(ledger: DataFrame) -> DataFrame:
    """Add `pl_type`: "adjustment" for manual adjustments and null otherwise."""
    return ledger.withColumn("pl_type", F.when(remarks.is_adjustment(), "adjustment"))


def linked_transaction_id() -> Column:
    """Return the payment id referenced by an adjustment, falling back to `transactionid`."""
    return F.coalesce(blank_to_null(remarks.extract_payment_id()), "transactionid")


def link_adjustments(ledger: DataFrame) -> DataFrame:
    """Set each adjustment's `transactionid` to the payment id it references, if any."""
    return ledger.withColumn("transactionid", linked_transaction_id())


def lookup_adjustment_merchant(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add `merchantname` for adjustments by looking up the merchant id in their remarks.

    Fails the job if an adjustment references a duplicate merchant id, rather than fanning out the
    join and double-counting amounts.
    """
    names = merchants.groupBy("id").agg(
        F.max("merchantname").alias("merchantname"), F.count("*").alias("_merchants")
    )
    is_adjustment = remarks.is_adjustment()
    merchant_id = remarks.extract_merchant_id()
    # Most entries reference no merchant. Use their own id as the join key to avoid shuffle skew.
    joined = lookup(
        ledger, names, {"id": F.when(is_adjustment, merchant_id).otherwise(F.col("id"))}
    )

    duplicate_error = F.raise_error(
        F.concat(F.lit("more than one merchant with the id "), merchant_id)
    )
    name = F.when(F.col("_merchants") > 1, duplicate_error).otherwise(
        F.col("merchantname")
    )
    return joined.withColumn("merchantname", F.when(is_adjustment, name)).drop(
        "_merchants"
    )


def bucket_ledger_amounts(entries: DataFrame) -> DataFrame:
    """Add one column per entry type: `amount_gbp` (even if null) if the type matches, else 0."""
    entry_type = F.col("entry_type")
    amount = F.col("amount_gbp")
    return entries.withColumns(
        {
            kind.bucket: F.when(entry_type == kind.name, amount).otherwise(0.0)
            for kind in ENTRY_TYPES
        }
    )


def sign_fx_entries(entries: DataFrame) -> DataFrame:
    """Add `fx_amount_gbp`: an FX leg's amount signed by its side (case-insensitive), else 0."""
    sign = _exchange_sign(F.upper("debitcredit"))
    return entries.withColumn(EXCHANGE.bucket, _apply_sign("amount_gbp", sign))


def local_revenue_and_cost(entries: DataFrame) -> DataFrame:
    """Add `gross_revenue_local` and `cost_local` in the entry's local currency.

    Side matching is case-sensitive here: an FX leg counts only if its side is uppercase.
    """
    revenue_sign = F.coalesce(
        type_sign({kind.name: kind.local_sign for kind in ENTRY_TYPES}),
        _exchange_sign(F.col("debitcredit")),
    )
    cost_sign = type_sign({kind.name: int(kind.is_cost) for kind in ENTRY_TYPES})
    return entries.withColumns(
        {
            "gross_revenue_local": _apply_sign("amount", revenue_sign),
            "cost_local": _apply_sign("amount", cost_sign),
        }
    )


def classify_entries(
    ledger: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return in-scope entries with `entry_type`, `amount_gbp`, buckets, `gross_gbp` and `cost_gbp`.

    Supports streaming DataFrames. The ledger is not shuffled as long as the rates can be broadcast.
    """
    entries = filter_in_scope(ledger, settings)
    if settings.link_adjustments:
        entries = link_adjustments(entries)
    return (
        entries.withColumn("entry_type", F.upper("transactiontype"))
        .transform(convert_ledger, rates)
        .transform(bucket_ledger_amounts)
        .withColumns({"gross_gbp": sum_gross_buckets(), "cost_gbp": sum_cost_buckets()})
    )


def enrich_entries(entries: DataFrame, merchants: DataFrame) -> DataFrame:
    """Enrich classified entries with debit/credit columns, local amounts and adjustment details."""
    return (
        entries.transform(sign_fx_entries)
        .transform(local_revenue_and_cost)
        .transform(split_currency_by_side)
        .transform(flag_entry_sides)
        .transform(parse_adjustment_remarks)
        .transform(flag_adjustments)
        .transform(lookup_adjustment_merchant, merchants)
        .select(*ENTRY_COLUMNS)
    )


def _exchange_sign(side: Column) -> Column:
    return F.when(F.col("entry_type") == EXCHANGE.name, side_sign(side))


def _apply_sign(amount_col: str, sign: Column) -> Column:
    """Multiply the amount by `sign`, preserving null amounts. Return 0 where `sign` is null."""
    return F.when(sign.isNull(), 0.0).otherwise(sign * F.col(amount_col))
