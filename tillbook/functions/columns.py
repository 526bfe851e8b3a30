"""General-purpose column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_present(*columns: ColumnOrName) -> Column:
    """Check that no column is null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return all_of(F.isnotnull(column) for column in columns)


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return F.when(
        as_column(denominator) > 0, as_column(numerator) / as_column(denominator)
    )


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check for a case-insensitive substring match, returning false for null text."""
    return is_true(F.lower(text).contains(substring.lower()))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def concat_sorted(col_name: str, distinct: bool = False) -> Column:
    """Aggregate non-null values into a sorted, comma-separated string; null if there are none."""
    values = f"DISTINCT `{col_name}`" if distinct else f"`{col_name}`"
    return F.expr(f"listagg({values}, ', ') WITHIN GROUP (ORDER BY `{col_name}`)")
