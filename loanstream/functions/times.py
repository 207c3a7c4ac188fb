"""Time arithmetic on UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

from loanstream.schema import BATCH_SECONDS

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_MONTH_PATTERN = rf"\A(?:{'|'.join(_MONTHS)})-(?:19|2[0-9])[0-9]{{2}}\z"


def to_interval_id(timestamp: Column | str, seconds: int) -> Column:
    """Return the ID of the epoch-aligned interval of ``seconds`` that contains the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def interval_start(interval: Column | str, seconds: int) -> Column:
    """Return the start timestamp for an interval ID from `to_interval_id`."""
    interval = col(interval) if isinstance(interval, str) else interval
    return timestamp_seconds(interval * seconds)


def to_batch_id(timestamp: Column | str = "arrived_at") -> Column:
    """Return the ID of the 20-second batch that contains the timestamp.

    IDs are derived from the timestamp rather than a counter, so they are stable across runs.
    """
    return to_interval_id(timestamp, BATCH_SECONDS)


def batch_start(batch_id: Column | str = "batch_id") -> Column:
    """Return the start timestamp of a batch."""
    return interval_start(batch_id, BATCH_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(to_interval_id(timestamp, SECONDS_PER_DAY).cast("int"))


def parse_month(column: str) -> Column:
    """Parse a month like ``Mar-2023`` to its first day, or return null for any other format."""
    return when(col(column).rlike(_MONTH_PATTERN), try_to_date(column, "MMM-yyyy"))


def event_time() -> Column:
    """Return a message's producer timestamp, falling back to the broker timestamp."""
    return coalesce("created_at", "arrived_at")


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the microseconds elapsed from ``earlier`` to ``later``."""
    return unix_micros(later) - unix_micros(earlier)
