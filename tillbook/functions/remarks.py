"""Parse the manual adjustment fields that the operations team encodes in ledger remarks.

The format is `ops#merchant id#subtype#note#payment id`. Missing trailing fields are empty strings,
and all fields are null when `remarks` is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DELIMITER = "#"


def is_adjustment() -> Column:
    """Check whether the remarks contain the adjustment field delimiter."""
    return F.col("remarks").contains(_DELIMITER)


def extract_merchant_id() -> Column:
    """Extract the id of the merchant that the adjustment applies to."""
    return _extract_field(2)


def subtype() -> Column:
    """Extract the adjustment subtype, such as "refund"."""
    return _extract_field(3)


def extract_payment_id() -> Column:
    """Extract the id of the payment or earlier adjustment being adjusted."""
    return _extract_field(5)


def _extract_field(position: int) -> Column:
    return F.split_part("remarks", F.lit(_DELIMITER), F.lit(position))
