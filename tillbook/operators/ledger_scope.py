"""Scope filters that select the ledger entries included in crypto revenue.

Each rule is a predicate that an entry must satisfy; a null result excludes the entry. The same
predicates are pushed down to the Parquet scan and give the exclusion reasons in
`with_scope_verdict`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import remarks
from tillbook.functions.columns import all_of, blank_to_null, is_true
from tillbook.functions.times import timestamp_literal
from tillbook.operators.entry_types import ENTRY_TYPES
from tillbook.settings import DEFAULTS, Settings


def has_real_merchant(settings: Settings = DEFAULTS) -> Column:
    """Check that the entry has a merchant ID without the test prefix."""
    return ~F.col("merchantid").startswith(settings.test_merchant_prefix)


def is_crypto_or_manual(settings: Settings = DEFAULTS) -> Column:
    """Check that the payment method is crypto, or is null with remarks marking a manual entry."""
    method = F.col("paymentmethod")
    if settings.manual_subtypes is None:
        has_manual_remarks = F.col("remarks").isNotNull()
    else:
        subtypes = [subtype.lower() for subtype in settings.manual_subtypes]
        has_manual_remarks = F.lower(remarks.subtype()).isin(subtypes)
    return method.isin(*settings.crypto_methods) | (
        method.isNull() & has_manual_remarks
    )


def has_usable_id(settings: Settings = DEFAULTS) -> Column:
    """Check that the transaction ID is neither null nor a denylisted placeholder."""
    transaction_id = F.col("transactionid")
    return transaction_id.isNotNull() & ~transaction_id.isin(
        *settings.denied_transaction_ids
    )


def is_past_cutover(settings: Settings = DEFAULTS) -> Column:
    """Check that the entry was created at or after the cutover, or that its type is exempt."""
    post_cutover_types = [
        entry_type.name for entry_type in ENTRY_TYPES if entry_type.since_cutover
    ]
    is_exempt = ~F.upper("transactiontype").isin(post_cutover_types)
    return (
        F.col("createdat") >= timestamp_literal(settings.revenue_cutover)
    ) | is_exempt


# Rules in evaluation order, keyed by the verdict assigned to an entry that fails them.
SCOPE_RULES = {
    "test_merchant": has_real_merchant,
    "not_crypto": is_crypto_or_manual,
    "bad_id": has_usable_id,
    "before_cutover": is_past_cutover,
}


def filter_in_scope(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the entries that satisfy every scope rule."""
    in_scope = all_of(rule(settings) for rule in SCOPE_RULES.values())
    return _resolve_merchant(ledger, settings).where(in_scope)


def with_scope_verdict(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `verdict`: the first rule that excludes the entry, or "kept"."""
    failures = [
        F.when(~is_true(rule(settings)), verdict)
        for verdict, rule in SCOPE_RULES.items()
    ]
    verdict = F.coalesce(*failures, F.lit("kept"))
    return _resolve_merchant(ledger, settings).withColumn("verdict", verdict)


def _resolve_merchant(ledger: DataFrame, settings: Settings) -> DataFrame:
    if settings.merchant_filter == "recorded":
        return ledger
    remarks_merchant_id = blank_to_null(remarks.extract_merchant_id())
    return ledger.withColumn(
        "merchantid", F.coalesce("merchantid", remarks_merchant_id)
    )
