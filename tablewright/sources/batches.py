"""Helpers for a feed's numbered batches; a higher ``batch_no`` is newer."""

from pyspark.sql import DataFrame

from tablewright.runtime.sizes import collect_bounded

MAX_BATCHES = 100_000


def batch_numbers(df: DataFrame) -> list[int]:
    """Return the distinct ``batch_no`` values in ascending order."""
    batches = collect_bounded(df.select("batch_no").distinct(), MAX_BATCHES, "batches")
    return sorted(row.batch_no for row in batches)
