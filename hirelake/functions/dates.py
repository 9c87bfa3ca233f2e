"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_start(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def month_start(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def time_bucket(instant: Column | str, hours: int) -> Column:
    """Return a timestamp's bucket index, using epoch-aligned buckets of width `hours`."""
    return floor(unix_seconds(instant) / (hours * 3600))


def time_bucket_start(bucket: Column, hours: int) -> Column:
    """Return the start timestamp of a `time_bucket`."""
    return timestamp_seconds(bucket * (hours * 3600))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Unlike calendar arithmetic, this is unaffected by DST."""
    return unix_micros(end) - unix_micros(start)
