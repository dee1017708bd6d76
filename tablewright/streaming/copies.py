"""Deduplicate rows in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from tablewright.functions.names import column


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp,
    even on replay. State grows with the number of distinct rows, since duplicates can arrive
    arbitrarily late.
    """
    seen_df = (
        df.withColumn("_seen_at", current_timestamp())
        .groupBy(*map(column, df.columns))
        .agg(
            F.min("_seen_at").alias("_first_seen"),
            F.max("_seen_at").alias("_last_seen"),
        )
    )
    return seen_df.where(col("_first_seen") == col("_last_seen")).drop(
        "_first_seen", "_last_seen"
    )
