"""Parsing and arithmetic for amounts, which all sources provide as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.columns import ColumnOrName, as_column

# Decimal type for amounts that must balance exactly; GBP valuations use doubles.
MONEY = DecimalType(38, 8)

# Stricter than Spark's cast, which would also let "NaN", "Infinity" and "1d" into a sum.
_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_numeric(text: ColumnOrName) -> Column:
    """Check whether a string is a decimal number with optional sign, exponent and space padding."""
    return as_column(text).rlike(_DECIMAL_NUMBER)


def to_amount(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    return F.when(is_numeric(text), as_column(text).try_cast("double"))


def to_exact_amount(text: ColumnOrName, dtype: DecimalType = MONEY) -> Column:
    """Parse a string as a decimal, rounded half-up, returning null if it is not numeric.

    Overflow fails the job, because returning null would silently drop the largest amounts.
    """
    overflow_message = F.format_string(
        f"the amount %s does not fit {dtype.simpleString()}", text
    )
    parsed = F.coalesce(
        as_column(text).try_cast(dtype), F.raise_error(overflow_message)
    )
    # The decimal cast rejects large exponents even when the value is zero or near zero.
    is_near_zero = F.abs(as_column(text).try_cast("double")) < 1e-40
    return F.when(
        is_numeric(text), F.when(is_near_zero, F.lit(0).cast(dtype)).otherwise(parsed)
    )


def try_exact_amount(text: ColumnOrName, dtype: DecimalType) -> Column:
    """Parse a string as a decimal, rounded half-up; return null if non-numeric or on overflow."""
    return F.when(is_numeric(text), as_column(text).try_cast(dtype))


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract two `MONEY` values exactly.

    The operands are narrowed first, because at full precision Spark would drop a decimal place.
    """
    narrow_type = DecimalType(MONEY.precision - 1, MONEY.scale)
    return as_column(left).cast(narrow_type) - as_column(right).cast(narrow_type)


def log_size(value: ColumnOrName) -> Column:
    """Return the natural logarithm of a positive, finite value, and null otherwise."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), F.log(value))


def token_value(units: ColumnOrName, decimals: ColumnOrName) -> Column:
    """Convert a count of a token's smallest unit to an exact decimal number of tokens.

    The count can exceed 64 bits, so it is scaled by appending an exponent instead of dividing.
    Returns null unless the count is all digits, `decimals` is 0 to 18 and the value is under 10^18.
    """
    units = as_column(units)
    decimals = as_column(decimals)
    scaled = F.concat(units, F.lit("e-"), decimals.cast("string"))
    is_valid = units.rlike(r"\A[0-9]+\z") & decimals.between(0, 18)
    return F.when(is_valid, scaled.try_cast(DecimalType(36, 18)))
