"""Timestamp parsing and formatting. All functions use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    format_string,
    left,
    length,
    lit,
    pmod,
    right,
    timestamp_micros,
    unix_micros,
    when,
)

from runledger.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def parse_time(text: str) -> datetime:
    """Parse an ISO date or datetime parameter, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with seconds and a UTC offset. Returns null for other formats or invalid dates."""
    # A cast only supports offsets up to 18 hours; larger ones are subtracted explicitly.
    local_as_utc = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), local_as_utc - offset),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def window_start(timestamp: Column, duration: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of `duration` microseconds containing `timestamp`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration)))


def shifted(timestamp: Column, micros: Column | int) -> Column:
    """Add elapsed microseconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def format_utc_timestamp(timestamp: Column, separator: str = " ") -> Column:
    """Format a timestamp as a string that sorts chronologically, like 2026-04-03 13:01:30.538293."""
    micros = pmod(unix_micros(timestamp), lit(DAY))
    time_parts = [
        floor_div(micros, HOUR),
        floor_div(micros % HOUR, MINUTE),
        floor_div(micros % MINUTE, SECOND),
    ]
    time_of_day = format_string("%02d:%02d:%02d.%06d", *time_parts, micros % SECOND)
    return concat(utc_date(timestamp).cast("string"), lit(separator), time_of_day)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, like 2026-04-03T13:01:30.538293+00:00."""
    return concat(format_utc_timestamp(timestamp, "T"), lit("+00:00"))
