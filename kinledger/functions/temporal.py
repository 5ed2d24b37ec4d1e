"""Date and time arithmetic. Timestamps are TIMESTAMP_NTZ values in UTC; no result depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    month,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    year,
)

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def timestamp_at_second(date: Column, seconds: Column) -> Column:
    """Return the timestamp `seconds` after midnight on the given date."""
    return date.cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return try_add(
        timestamp_literal(_EPOCH), try_multiply(expr("INTERVAL '0.001' SECOND"), millis)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / 3.6e9


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to an instant (TIMESTAMP_LTZ), which a writer can format in any time zone."""
    return timestamp_micros(micros_between(timestamp_literal(_EPOCH), timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant (TIMESTAMP_LTZ) to a UTC TIMESTAMP_NTZ."""
    return timestamp_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        instant
    )


def to_date_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def full_years_between(start: Column | str, end: Column | str) -> Column:
    """Return the completed years between two dates, negative if they are reversed. 2020-02-29 to 2021-02-28 is 0."""
    return ((to_date_key(end) - to_date_key(start)) / 10_000).cast("int")
