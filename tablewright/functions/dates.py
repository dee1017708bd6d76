"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_DAY * 1e6)
