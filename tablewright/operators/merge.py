"""Key-based upserts of a delta into a base table, and deduplication helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from tablewright.functions.names import column
from tablewright.functions.nulls import all_not_null
from tablewright.operators.joins import semi_join, anti_join, skew_join
from tablewright.operators.stack import union_all
from tablewright.runtime.scratch import materialize_if_needed


def upsert(base_df: DataFrame, delta_df: DataFrame, key: str) -> DataFrame:
    """Return all delta rows plus the base rows whose key is not in the delta.

    Neither side is deduplicated, null keys never match, and columns missing from one side are
    filled with null. The delta is read twice.
    """
    return union_all([anti_join(base_df, delta_df, key), delta_df], by_name=True)


def upsert_by_rank(
    base_df: DataFrame, delta_df: DataFrame, key: str, rank_col: str
) -> DataFrame:
    """For each key in the delta, keep all rows from either side with the highest ``rank_col``; nulls rank lowest.

    Deltas can therefore be merged in any order. Rows whose key is null or not in the delta are all kept.
    """
    combined_df = union_all([base_df, delta_df], by_name=True)
    candidates = semi_join(
        combined_df.select(key, rank_col).where(all_not_null(rank_col)), delta_df, key
    )
    max_ranks = materialize_if_needed(
        candidates.groupBy(key).agg(F.max(rank_col).alias("_highest"))
    )
    joined_df = skew_join(combined_df, max_ranks, on=key, how="left", unique=True)
    return joined_df.where(
        col("_highest").isNull() | (col(rank_col) == col("_highest"))
    ).drop("_highest")


def first_per_key(rows: DataFrame, keys: list[str], *order_by: Column) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (sort keys from ``functions.ordering``)."""
    value_cols = [column(name) for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*map(column, rows.columns))


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` has duplicate values."""
    if duplicate := rows.groupBy(key).count().where(col("count") > 1).first():
        raise ValueError(f"{key} {duplicate[key]!r} has {duplicate['count']} rows")
