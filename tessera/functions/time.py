"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_post_time(c: Column | str) -> Column:
    """Parse 'Mon Mar 02 00:00:01 +0000 2026' to a timestamp; null if it does not parse.

    The weekday name is dropped first because Spark parses no day-of-week
    field; the explicit offset makes the result independent of the session
    time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    body = F.when(col.rlike(r"^[A-Za-z]{3} "), F.substring(col, 5, 1 << 20))
    return F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss Z yyyy"))


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    """The UTC hour a timestamp falls in."""
    return floor_to_seconds(ts, 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
