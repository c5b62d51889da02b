"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for watermarks and time windows."""
    return f"{micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def intervals_between(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Return the number of whole intervals between two timestamps, rounded towards zero."""
    return call_function("div", micros_between(start, end), lit(micros(interval)))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the bucket index of ``timestamp``, in buckets of ``width`` since the Unix epoch."""
    return floor(unix_seconds(timestamp) / (width // SECOND))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return timestamp_seconds(bucket * (width // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds as needed."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")
