"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone.

Spark's built-in `timestampdiff` and `date_trunc` convert to a zoned timestamp first, which shifts
timestamps that fall into a daylight-saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def instant(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def utc_clock() -> datetime:
    """Return the current time as a naive UTC datetime, the convention used by all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds."""
    return F.expr(f"INTERVAL {int(count)} SECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from `start` to `end`, negative if `end` is earlier."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def timestamp_to_seconds(ts: Column) -> Column:
    """Convert `ts` to whole seconds since 0001-01-01.

    Spark can skip Parquet row groups on a numeric column but not on a `timestamp_ntz`, even though
    the plan shows the filter as pushed down. Tables filtered by time therefore also store this.
    """
    return (ts - instant(datetime.min)).cast("bigint")


def seconds_to_timestamp(n_seconds: Column) -> Column:
    """Convert the output of `timestamp_to_seconds` back to a `timestamp_ntz`."""
    return instant(datetime.min) + seconds(1) * n_seconds


def period_start(ts: Column, period_seconds: int) -> Column:
    """Truncate `ts` to the start of its minute, hour or other fixed-length period."""
    elapsed = timestamp_to_seconds(ts)
    return seconds_to_timestamp(elapsed - elapsed % period_seconds)
