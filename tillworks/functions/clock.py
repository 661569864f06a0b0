"""UTC date and time helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp of the landing snapshot, used as the as-of time of the built-in queries.
LANDING_TIME = datetime(2025, 8, 31, 12, tzinfo=timezone.utc)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

DAY_PATTERN = "yyyy-MM-dd"
MONTH_PATTERN = "yyyy-MM"


def now() -> datetime:
    """Return the current UTC time. Call once per job so all its tables share one timestamp."""
    return datetime.now(timezone.utc)


def timestamp_or_now(as_of: datetime | None) -> Column:
    """Return `as_of` as a timestamp, or the query run time if None. Naive datetimes are UTC."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add an exact number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def days_before(as_of: datetime | None, days: int) -> Column:
    """Return the start of a trailing window ending at `as_of`, preserving the time of day."""
    return add_seconds(timestamp_or_now(as_of), -days * SECONDS_PER_DAY)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_day_start(day: Column) -> Column:
    """Return the timestamp at the start of a UTC calendar day."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def format_month(day: Column | str) -> Column:
    """Format a date as a month, e.g. 2025-03. Formatting is slow, so apply it after aggregating."""
    return F.date_format(day, MONTH_PATTERN)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from `start` to `end`."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", elapsed_micros, F.lit(MICROS_PER_SECOND))
