"""Window functions over groups that may be too large for one task.

A window processes each group in a single task, which works for all but hot keys. Those groups are
instead range-partitioned into slices by group key and sort order. Windows run within each slice,
and a table with a few rows per slice carries adjacent values and sums across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tablewright.operators.joins import skew_join, split_off_hot_keys
from tablewright.runtime.scratch import materialize
from tablewright.runtime.sizes import is_small

_GROUP_COLUMN = "_group"
_SLICE_COLUMN = "_slice"


class Scan(Protocol):
    """A window calculation over a group that can be computed per slice and then combined."""

    def over(self, window: WindowSpec) -> Column:
        """Return the result for a window that covers the whole group."""

    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate of this slice that the other slices need."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-in value from the summaries of the other slices in its group."""

    def complete(self, window: WindowSpec, carry_in: Column) -> Column:
        """Return the result for a window that covers one slice, combined with its carry-in value."""


@dataclass(frozen=True)
class Lag:
    """A column's value in the previous row; null in a group's first row."""

    name: str

    def over(self, window: WindowSpec) -> Column:
        return lag(self.name).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.name, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def complete(self, window: WindowSpec, carry_in: Column) -> Column:
        return when(lag(_SLICE_COLUMN).over(window).isNull(), carry_in).otherwise(
            self.over(window)
        )


@dataclass(frozen=True)
class LastNonNull:
    """A column's last non-null value in the preceding rows."""

    name: str

    def over(self, window: WindowSpec) -> Column:
        return self.carry(col(self.name), window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.name, when(col(self.name).isNotNull(), sort_key))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def complete(self, window: WindowSpec, carry_in: Column) -> Column:
        return coalesce(self.over(window), carry_in)


@dataclass(frozen=True)
class Lead:
    """A column's value in the next row; null in a group's last row."""

    name: str

    def over(self, window: WindowSpec) -> Column:
        return lead(self.name).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.name, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def complete(self, window: WindowSpec, carry_in: Column) -> Column:
        return when(lead(_SLICE_COLUMN).over(window).isNull(), carry_in).otherwise(
            self.over(window)
        )


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The cumulative sum of a non-null amount, including the current row."""

    amount: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.amount)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return type(self)(summary).over(slice_window) - summary

    def complete(self, window: WindowSpec, carry_in: Column) -> Column:
        return self.over(window) + coalesce(carry_in, lit(0))


class GroupSum(RunningSum):
    """The sum of a non-null amount over the row's whole group."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )


@dataclass(frozen=True)
class Groups:
    """Rows split into hot and non-hot groups. Chained scans shuffle the non-hot groups only once."""

    key: str
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, keys_like: DataFrame | None = None
    ) -> "Groups":
        """Group ``df`` by ``key``. Pass ``keys_like`` to detect hot keys from a DataFrame that is cheaper to read."""
        return cls(
            key, *split_off_hot_keys(df, key, df if keys_like is None else keys_like)
        )

    def scan(self, order_by: Sequence[str], **scans: Scan) -> "Groups":
        """Add one column per scan, in ascending order of ``order_by``, which must be unique within each group."""
        window = Window.partitionBy(self.key).orderBy(*order_by)
        ordinary_df = self.ordinary.withColumns(
            {name: scan.over(window) for name, scan in scans.items()}
        )
        hot_df = (
            None
            if self.hot is None
            else _scan_in_slices(self.hot, [self.key], order_by, scans)
        )
        return Groups(self.key, ordinary_df, hot_df)

    def where(self, condition: Column) -> "Groups":
        """Filter the rows before the next scan."""
        return Groups(
            self.key,
            self.ordinary.where(condition),
            None if self.hot is None else self.hot.where(condition),
        )

    def rows(self) -> DataFrame:
        """Return all groups as a single DataFrame."""
        return self.ordinary if self.hot is None else self.ordinary.union(self.hot)


def scan_table(df: DataFrame, order_by: Sequence[str], **scans: Scan) -> DataFrame:
    """Add one column per scan over the whole table, in ascending order of ``order_by``, which must be unique."""
    if not is_small(df):
        return _scan_in_slices(df, [], order_by, scans)
    return (
        Groups(_GROUP_COLUMN, df.withColumn(_GROUP_COLUMN, lit(0)), None)
        .scan(order_by, **scans)
        .rows()
        .drop(_GROUP_COLUMN)
    )


def rank_descending(df: DataFrame, amount_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, defined as 1 plus the number of rows with a greater, non-null ``amount_col``.

    Only distinct amounts are sorted, so ties add no cost. The input is read more than once.
    """
    value_counts = (
        df.groupBy(amount_col).count().withColumn("_negated", -col(amount_col))
    )
    cumulative_counts = _scan_in_slices(
        value_counts, [], ["_negated"], {"reached": RunningSum(col("count"))}
    )
    ranks = cumulative_counts.select(
        amount_col, (col("reached") - col("count") + 1).alias(rank_col)
    )
    return skew_join(df, ranks, on=amount_col, unique=True)


def _scan_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Scan a bounded number of groups of any size. If ``keys`` is empty, all rows form one group."""
    # Range boundaries come from sampling, so materialize the slices before anything depends on them.
    id_cols = {
        _SLICE_COLUMN: spark_partition_id(),
        _GROUP_COLUMN: struct(*keys) if keys else lit(0),
    }
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(id_cols)
    )
    window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order_by)
    joined_df = sliced_df.join(
        broadcast(_compute_slice_carries(sliced_df, order_by, scans)),
        [_SLICE_COLUMN, _GROUP_COLUMN],
        "left",
    )
    result_cols = [
        scan.complete(window, col(f"_carried_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return joined_df.select(*df.columns, *result_cols)


def _compute_slice_carries(
    sliced_df: DataFrame, order_by: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute carry-in values per slice and group: one row per group, plus one per slice boundary it spans."""
    summaries = [
        scan.summary(struct(*order_by)).alias(name) for name, scan in scans.items()
    ]
    slice_window = Window.partitionBy(_GROUP_COLUMN).orderBy(_SLICE_COLUMN)
    carry_cols = [
        scan.carry(col(name), slice_window).alias(f"_carried_{name}")
        for name, scan in scans.items()
    ]
    return (
        sliced_df.groupBy(_SLICE_COLUMN, _GROUP_COLUMN)
        .agg(*summaries)
        .select(_SLICE_COLUMN, _GROUP_COLUMN, *carry_cols)
    )
