"""Helpers for timezone-naive timestamps and calendar periods.

All timestamps are ``timestamp_ntz``. Avoid ``date_trunc``, ``date_format`` and ``timestampdiff``:
they convert through the session time zone, which shifts timestamps that fall in a DST gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_TYPES = ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR")
SECONDS_PER_HOUR = 3600
# ``to_json`` options that match the output format of ``format_iso_timestamp``.
ISO_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def period_start(period_type: str, timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its calendar period. Weeks start on Monday."""
    if period_type not in PERIOD_TYPES:
        raise ValueError(
            f"period type must be one of {PERIOD_TYPES}, not {period_type!r}"
        )
    day = F.to_date(timestamp)
    return day if period_type == "DAY" else F.trunc(day, period_type)


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2021-01-31T09:05:00.000000``."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )
