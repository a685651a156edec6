"""Timestamp parsing, formatting and arithmetic. The session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    replace,
    timestamp_seconds,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_PREFIX_PATTERN = r"\A\s*+(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]"
# Epoch seconds of the earliest and latest timestamps with a four-digit year.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fraction and offset, or return null if invalid.

    A plain cast would also accept `12:30` as a time today, making replays non-deterministic.
    """
    return when(text.rlike(DATE_PREFIX_PATTERN), text.try_cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if the year is outside 0001-9999."""
    return when(seconds.between(FIRST_SECOND, LAST_SECOND), timestamp_seconds(seconds))


def format_iso(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS`, appending microseconds if nonzero."""
    return replace(date_format(timestamp, ISO_FORMAT), lit(".000000"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
