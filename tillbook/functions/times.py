"""Date and time arithmetic on `timestamp_ntz` columns that hold UTC.

`date_trunc`, `unix_timestamp` and `timestampdiff` use the session time zone and give incorrect
results around DST transitions. These helpers are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column

_EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval that can be added to a timestamp."""
    return F.make_dt_interval(
        F.lit(duration.days), F.lit(0), F.lit(0), F.lit(duration.seconds)
    )


def day_of(ts: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(ts).cast("date")


def week_of(ts: ColumnOrName) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(day_of(ts), "week")


def month_of(ts: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(ts), "month")


def quarter_of(ts: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(day_of(ts), "quarter")


def part_of_day(ts: ColumnOrName) -> Column:
    """Return the label of the timestamp's three-hour bucket, such as "09h"."""
    return F.format_string("%02dh", F.hour(ts) - F.hour(ts) % 3)


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index for use in differences and range frames."""
    return F.year(day) * 12 + F.month(day)


def period_number(ts: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    return F.floor(
        _exact_seconds(timestamp_literal(_EPOCH), ts) / int(duration.total_seconds())
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def to_event_time(ts: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type that watermarks accept."""
    return F.timestamp_seconds(_exact_seconds(timestamp_literal(_EPOCH), ts))


def from_event_time(ts: ColumnOrName) -> Column:
    """Convert a `timestamp` back to a UTC `timestamp_ntz`; the inverse of `to_event_time`."""
    return timestamp_literal(_EPOCH) + F.unix_micros(ts) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
