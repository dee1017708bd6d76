"""Deduplicate and compact the history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tablewright.functions.dates import utc_date
from tablewright.warehouse.versions import VersionedTable

COMPACTION_COLUMNS = ("run_date", "copies")


def compact_history(table: VersionedTable) -> DataFrame:
    """Publish a deduplicated history, partitioned by ``run_date``, with occurrence counts in ``copies``.

    The table switches to the new version only if the written ``copies`` sum to the original total.
    """
    history = table.read()

    def validate_row_count(written_df: DataFrame) -> None:
        if (actual := _sum_copy_counts(written_df)) != (
            expected := _sum_copy_counts(history)
        ):
            raise ValueError(
                f"the compacted history stands for {actual} rows instead of {expected}"
            )

    return table.publish(
        by_day(history), partition_by=["run_date"], check=validate_row_count
    )


def is_compacted(results: DataFrame) -> bool:
    """Return whether the schema has the compaction columns. These are null in rows that were never compacted."""
    return set(COMPACTION_COLUMNS) <= set(results.columns)


def by_day(results: DataFrame) -> DataFrame:
    """Compact raw or previously compacted results and rebalance them for a write partitioned by ``run_date``."""
    value_columns = [name for name in results.columns if name not in COMPACTION_COLUMNS]
    deduplicated_df = (
        _with_copy_counts(results)
        .groupBy(value_columns)
        .agg(
            F.sum("copies").alias("copies"), utc_date(col("run_time")).alias("run_date")
        )
    )
    # Rebalancing writes a small date partition as one file and splits a large one across tasks.
    return deduplicated_df.hint("rebalance", "run_date")


def _with_copy_counts(results: DataFrame) -> DataFrame:
    return (
        results.fillna({"copies": 1})
        if is_compacted(results)
        else results.withColumn("copies", lit(1))
    )


def _sum_copy_counts(results: DataFrame) -> int:
    return _with_copy_counts(results).agg(zeroifnull(F.sum("copies"))).first()[0]
