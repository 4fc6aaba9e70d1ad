"""Exact arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_ntz_literal(EPOCH), ts)


def as_instant(ts: Column) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to the `timestamp` type watermarks require."""
    return F.timestamp_micros(epoch_micros(ts))


def as_local_time(instant: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(instant) * F.lit(MICROSECOND)


def floor_time(ts: Column, step: timedelta) -> Column:
    """Round `ts` down to a multiple of `step`."""
    remainder = F.pmod(
        micros_between(timestamp_ntz_literal(EPOCH), ts), F.lit(step // MICROSECOND)
    )
    return ts - remainder * F.lit(MICROSECOND)


def ceil_time(ts: Column, step: timedelta) -> Column:
    """Round `ts` up to a multiple of `step`."""
    return floor_time(ts + F.lit(step - MICROSECOND), step)


def time_sort_key(ts: Column) -> Column:
    """Return a sort key that orders by `ts` ascending, with nulls last."""
    return F.struct(ts.isNull().alias("is_null"), ts.alias("rank"))


def newest_first(ts: Column) -> Column:
    """Return a sort key that orders by `ts` descending, with nulls last."""
    return F.struct(
        ts.isNull().alias("is_null"), (timestamp_ntz_literal(EPOCH) - ts).alias("rank")
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"
