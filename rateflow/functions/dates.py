"""Date and time expressions. Timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    sequence,
    timestamp_add,
    transform,
    trunc,
    unix_date,
    when,
)

from rateflow.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def to_epoch_micros(value: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (to_naive_utc(value) - EPOCH) // timedelta(microseconds=1)


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, timestamp_lit(EPOCH))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact, signed number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(as_column(day).cast("date"), "week")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(day).cast("date"), "month")


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive. ``start`` must not be after ``end``."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def period_label(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format a date range as ``yyyy-MM-dd/yyyy-MM-dd``, returning null if either date is null."""
    return concat(
        as_column(start).cast("string"), lit("/"), as_column(end).cast("string")
    )
