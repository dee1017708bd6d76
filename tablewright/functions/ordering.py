"""Sort keys expressed as comparable column values.

Packed into a struct, they let ``min`` select the first row per group under any ordering. Unlike a
ranking window, this is partially aggregated before the shuffle, so it is not affected by skew.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, struct, unix_micros, when


def asc_sort_key(value: Column) -> Column:
    """Build a key that sorts by ``value`` ascending, with nulls last."""
    return struct(value.isNull().alias("missing"), value.alias("value"))


def desc_sort_key(value: Column) -> Column:
    """Build a key that sorts by the integer ``value`` descending, with nulls last."""
    return asc_sort_key(bitwise_not(value))


def timestamp_desc_sort_key(timestamp: Column) -> Column:
    """Build a key that sorts by ``timestamp`` descending, with nulls last."""
    return desc_sort_key(unix_micros(timestamp))


def first_value_by(value: Column, *sort_keys: Column) -> Column:
    """Aggregate to the first non-null ``value`` ordered by ``sort_keys``, breaking ties by the smallest value."""
    return F.min(when(value.isNotNull(), struct(*sort_keys, value.alias("winner"))))[
        "winner"
    ]
