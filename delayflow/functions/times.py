"""Date, timestamp and time-of-day expressions. Unparseable strings yield null, and timestamps are handled in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    dayofyear,
    expr,
    least,
    lit,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from delayflow.functions.values import ColumnOrName, as_column, is_full_match

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440

_DATE = r"\d{4}-\d{2}-\d{2}"
_COMPACT_DATE = r"\A(\d{4})(\d{2})(\d{2})\z"
_DATE_AND_TIME = _DATE + r"T\d{2}:\d{2}:\d{2}(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_CLOCK_TIME = r"(?:[01]?\d|2[0-3])?[0-5]\d|\d|24\d\d"


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(is_full_match(text, _DATE), as_column(text).try_cast("date"))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading date of a timestamp string, ignoring the rest, including any time zone."""
    return iso_date(substring(text, 1, 10))


def form_date(text: ColumnOrName) -> Column:
    """Parse a user-entered date in ``yyyy-MM-dd`` or ``yyyyMMdd`` format, ignoring any time after a ``T``."""
    return iso_date(
        regexp_replace(substring_index(text, "T", 1), _COMPACT_DATE, "$1-$2-$3")
    )


def iso_instant(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and zone offset, defaulting to UTC."""
    text = as_column(text)
    zoned = when(is_full_match(text, _DATE_AND_TIME + _ZONE), text)
    return zoned.when(
        is_full_match(text, _DATE_AND_TIME), concat(text, lit("Z"))
    ).try_cast("timestamp")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    max_millis = (2**63 - 1) // 1000
    return when(millis.between(-max_millis, max_millis), timestamp_millis(millis))


def _to_utc_ntz(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return _to_utc_ntz(timestamp).cast("date")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, plus any fractional seconds without trailing zeros."""
    return _to_utc_ntz(timestamp).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, without a zone suffix. Inverse of :func:`iso_instant`."""
    return translate(format_utc_timestamp(timestamp), " ", "T")


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to the start of its tumbling window, with windows aligned to the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def interval(seconds: int) -> Column:
    return expr(f"INTERVAL {seconds:d} SECONDS")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def parse_hhmm(text: ColumnOrName) -> Column:
    """Parse one to four digits as an ``hhmm`` integer, without checking that it is a valid time."""
    return when(is_full_match(text, r"\d{1,4}"), as_column(text).try_cast("int"))


def clock_minutes(text: ColumnOrName) -> Column:
    """Convert ``hhmm`` to minutes since midnight. Schedules use ``24xx`` for end of day, which is clamped to 23:59."""
    hhmm = as_column(text).try_cast("int")
    minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    return when(
        is_full_match(text, _CLOCK_TIME), least(minutes, lit(MINUTES_PER_DAY - 1))
    )


def overnight_minutes(departure: ColumnOrName, arrival: ColumnOrName) -> Column:
    """Return the arrival in minutes since the start of the departure day, adding a day if it precedes departure."""
    departure = as_column(departure)
    arrival = as_column(arrival)
    return when(arrival < departure, arrival + MINUTES_PER_DAY).otherwise(arrival)


def to_utc_instant(date: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Build a timestamp from a date and the minutes since midnight UTC."""
    return timestamp_seconds(
        unix_date(date).cast("bigint") * SECONDS_PER_DAY + as_column(minutes) * 60
    )


def date_parts(date: ColumnOrName, monday: int) -> list[Column]:
    """Extract ``day_of_month``, ``day_of_week`` and ``day_of_year``. ``monday`` is the number assigned to Monday."""
    return [
        dayofmonth(date).alias("day_of_month"),
        (weekday(date) + monday).alias("day_of_week"),
        dayofyear(date).alias("day_of_year"),
    ]


def month_day(month: ColumnOrName, day: ColumnOrName) -> Column:
    """Return a ``month-day`` string such as ``3-7``, or null if either part is null."""
    return concat(
        as_column(month).cast("string"), lit("-"), as_column(day).cast("string")
    )
