"""Date and time expressions. All timestamps are ``timestamp_ntz`` in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)? *\z"
_OFFSET_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d:\d\d *\z"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp to UTC; no offset means UTC. Invalid values, such as 30 February, become null."""
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    ).when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN),
        to_utc_ntz(text.try_cast("timestamp_ltz")),
    )


def utc_now() -> Column:
    """Return the UTC start time of the current query or micro-batch, which is the same for all its rows."""
    return to_utc_ntz(F.current_timestamp())


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), timestamp)


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours in a DST gap of the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(column), extract_date(column).cast("timestamp_ntz")
    )


def extract_date(column: str) -> Column:
    """Cast a timestamp to a date."""
    return F.col(column).cast("date")


def format_date(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return extract_date(column).cast("string")


def to_month_index(timestamp: Column | str) -> Column:
    """Return the number of months since the start of year 0, for computing month differences."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_month_index(month_index: Column) -> Column:
    """Format a :func:`to_month_index` value as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))
