"""UTC timestamp arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=timezone.utc)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=timezone.utc)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current UTC time. Jobs call this once so that all their rows share a timestamp."""
    return datetime.now(timezone.utc)


def duration_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def epoch_micros(timestamp: datetime) -> int:
    """Convert `timestamp`, which must be timezone-aware, to microseconds since the Unix epoch."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return duration_micros(timestamp - EPOCH)


def day_number(timestamp: datetime) -> int:
    """Return the UTC day of `timestamp` as days since the Unix epoch."""
    return epoch_micros(timestamp) // duration_micros(DAY)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(timestamp)))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the epoch-based index of the start-inclusive period that contains `timestamp`."""
    return floor_divide(F.unix_micros(timestamp), duration_micros(length))


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Truncate `timestamp` to the start of its period of the given `length`."""
    return F.timestamp_micros(
        period_number(timestamp, length) * duration_micros(length)
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration`, which may be negative, to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def end_micros(end: Column | str) -> Column:
    """Convert `end` to epoch microseconds, mapping null (open-ended) to the maximum bigint."""
    return F.coalesce(F.unix_micros(end), F.lit(2**63 - 1))


def subtract_millis(timestamp: Column | str, millis: Column | str) -> Column:
    """Subtract `millis` milliseconds from `timestamp`; return null outside the years 1 to 9999."""
    result_micros = F.try_subtract(
        F.unix_micros(timestamp), F.try_multiply(millis, F.lit(1000))
    )
    in_range = result_micros.between(
        epoch_micros(MIN_TIMESTAMP), epoch_micros(MAX_TIMESTAMP)
    )
    return F.when(in_range, F.timestamp_micros(result_micros))
