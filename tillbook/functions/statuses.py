"""Predicates on the status, type and state columns of payments and blockchain transactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import is_true
from tillbook.settings import DEFAULTS, Settings

PAID_IN_FULL = ("paid", "credit")
COMPLETED = (*PAID_IN_FULL, "overpaid", "underpaid")


def has_status(*statuses: str) -> Column:
    """Check whether a payment's status, ignoring case, is one of the given lowercase statuses."""
    return is_true(F.lower("status").isin(*statuses))


def is_payout() -> Column:
    """Check whether a payment is a payout (an outgoing payment)."""
    return is_true(F.lower("type") == "payout")


def is_invoice() -> Column:
    """Check whether a payment is an invoice (a fixed amount requested in advance)."""
    return F.col("subtype").eqNullSafe("invoice")


def is_confirmed(settings: Settings = DEFAULTS) -> Column:
    """Check whether a blockchain transaction is confirmed."""
    return F.col("state") == settings.confirmed_state


def is_incoming() -> Column:
    """Check whether a blockchain transaction is inbound to the payment processor."""
    return F.col("direction") == "incoming"


def is_test_chain() -> Column:
    """Check whether a blockchain transaction is from a testnet or sandbox."""
    return is_true("istestnet") | is_true("issandbox")
