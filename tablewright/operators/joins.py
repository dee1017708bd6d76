"""Equi-joins that handle key skew on either side.

A side known to be small is broadcast. Otherwise, hot keys are detected by sampling and salted:
their rows on the skewed side are distributed across several salts, and their rows on the other
sides are replicated once per salt. Sampling only affects partitioning; results are exact.

Adaptive query execution is not enough on its own: it does not split a join against an aggregate,
or the nullable side of an outer join.
"""

from collections.abc import Mapping, Sequence
from typing import Literal
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, VariantType

from tablewright.functions.names import column
from tablewright.functions.nulls import all_not_null
from tablewright.operators.stack import union_all
from tablewright.runtime.scratch import materialize_if_needed
from tablewright.runtime.sizes import (
    has_explode,
    fits_broadcast,
    is_small,
    shuffle_partitions,
    stored_bytes,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Sample 200 rows per shuffle partition. A key that fills half a partition is hot, and is salted
# into buckets of a quarter of a partition each.
_SAMPLES_PER_PARTITION = 200
_HOT_KEY_SAMPLE_THRESHOLD = 100
_SAMPLES_PER_SALT = 50

# Few tables have larger rows, so a sample sized from this estimate is rarely too small and avoids a count().
_ESTIMATED_ROW_BYTES = 256

_JOIN_KEY_COLUMN = "_join_key"
_MATCHED_COLUMN = "_join_found"

# Hot keys by (column, shuffle partition count), cached for the lifetime of each DataFrame.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, int], pa.Table]] = (
    WeakKeyDictionary()
)


def skew_join(
    left: DataFrame,
    *right_dfs: DataFrame,
    on: str,
    how: JoinType = "inner",
    unique: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` with each of ``right_dfs`` on the column ``on``. Null keys never match.

    Each side is shuffled at most once. Materialize expensive inputs first, because hot key
    detection reads their key column. A DataFrame reused in another join is not resampled.

    :param unique: whether the right sides have one row per key, so only the left can have hot keys.
    :param keys_like: a DataFrame that is cheaper to sample and has the same key distribution as ``left``.
    """
    is_semi_or_anti = how in ("left_semi", "left_anti")
    output_cols = list(left.columns)
    if not is_semi_or_anti:
        output_cols += [
            name for right in right_dfs for name in right.columns if name != on
        ]
    small_dfs, large_dfs = [], []
    for right in right_dfs:
        can_broadcast = fits_broadcast(right)
        if is_semi_or_anti and not (can_broadcast or unique):
            # A delta often has few distinct keys. Checking their size first can avoid shuffling the left side.
            right = materialize_if_needed(right.select(column(on)).distinct())
            can_broadcast = is_small(right)
        (small_dfs if can_broadcast else large_dfs).append(right)
    left_keys = left if keys_like is None else keys_like
    joined_df = (
        _join_large(left, large_dfs, on, how, unique or is_semi_or_anti, left_keys)
        if large_dfs
        else left
    )
    for right in small_dfs:
        joined_df = joined_df.join(broadcast(right), on, how)
    return joined_df.select(*map(column, output_cols))


def semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``."""
    return skew_join(rows, keys_df.select(key), on=key, how="left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``keys_df``."""
    return skew_join(rows, keys_df.select(key), on=key, how="left_anti")


def lookup(
    rows: DataFrame,
    foreign_key: str,
    dimension_df: DataFrame,
    key: str,
    attributes: Mapping[str, str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Add dimension ``attributes`` (output name to dimension column) by joining ``foreign_key`` to ``key``.

    Duplicate dimension keys produce one row per match. Unmatched rows are dropped, or get null
    attributes with ``how="left"``. A dimension of unknown size is materialized first to check
    whether it can be broadcast.
    """
    lookup_df = dimension_df.select(
        column(key).alias(foreign_key),
        *(column(old).alias(new) for new, old in attributes.items()),
    )
    return skew_join(rows, materialize_if_needed(lookup_df), on=foreign_key, how=how)


def split_off_hot_keys(
    rows: DataFrame, key: str, keys_like: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into (non-hot, hot) by the hot keys of ``keys_like``; the latter is None if no key is hot."""
    hot_keys = _get_salt_counts([keys_like], key)
    if hot_keys is None:
        return rows, None
    is_hot = column(key).eqNullSafe(col(_JOIN_KEY_COLUMN))
    return rows.join(broadcast(hot_keys), is_hot, "left_anti"), rows.join(
        broadcast(hot_keys), is_hot, "left_semi"
    )


def _join_large(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    on: str,
    how: JoinType,
    unique: bool,
    left_keys: DataFrame,
) -> DataFrame:
    skew_candidates = [left_keys] if unique else [left_keys, *right_dfs]
    right_dfs = [right.where(all_not_null(on)) for right in right_dfs]
    if fits_broadcast(left):
        # Prefilter on the small left side's keys so that only matching rows are shuffled.
        broadcast_keys = broadcast(left.select(column(on)).distinct())
        right_dfs = [right.join(broadcast_keys, on, "left_semi") for right in right_dfs]
    salt_counts = _get_salt_counts(skew_candidates, on)
    # Spark underestimates the size of exploded data and might auto-broadcast it.
    left_broadcast_risk = how == "inner" and has_explode(left)
    right_dfs = [
        right.hint("merge") if left_broadcast_risk or has_explode(right) else right
        for right in right_dfs
    ]
    if salt_counts is None:
        for right in right_dfs:
            left = left.join(right, on, how)
        return left

    sides = range(len(skew_candidates))
    joined_df = _add_salts(left, 0, sides, salt_counts, on)
    for side, right in enumerate(right_dfs, start=1):
        salted_df = _add_salts(right, side, sides, salt_counts, on).drop(
            *map(_salt_count_column, sides)
        )
        joined_df = joined_df.join(
            salted_df.withColumn(_MATCHED_COLUMN, lit(True)),
            [on, *map(_salt_column, sides)],
            how,
        )
        if how == "left" and side in sides:
            # A key salted on this side is known to exist there, so drop unmatched rows caused by empty salt buckets.
            joined_df = joined_df.where(
                col(_MATCHED_COLUMN) | (col(_salt_count_column(side)) == 1)
            )
        joined_df = joined_df.drop(_MATCHED_COLUMN)
    return joined_df


def _get_salt_counts(dfs: Sequence[DataFrame], on: str) -> DataFrame | None:
    """Return one row per hot key with its salt count for each side, or None if no key is hot."""
    hot_key_dfs = []
    for side, df in enumerate(dfs):
        if df.isStreaming or is_small(df):
            continue
        # Null keys on the right sides are filtered out before the join.
        if hot_keys := (
            _find_hot_keys(df, on) if side == 0 else _find_hot_keys(df, on).drop_null()
        ):
            schema = (
                df.select(column(on).alias(_JOIN_KEY_COLUMN))
                .schema.toNullable()
                .add("salts", "integer")
            )
            salt_count_cols = (
                col("salts") if i == side else lit(1) for i in range(len(dfs))
            )
            hot_key_dfs.append(
                df.sparkSession.createDataFrame(hot_keys, schema).select(
                    _JOIN_KEY_COLUMN, *salt_count_cols
                )
            )
    if not hot_key_dfs:
        return None
    counts = union_all(hot_key_dfs).toDF(
        _JOIN_KEY_COLUMN, *map(_salt_count_column, range(len(dfs)))
    )
    return (
        counts.groupBy(_JOIN_KEY_COLUMN).agg(
            *(F.max(name).alias(name) for name in counts.columns[1:])
        )
        if hot_key_dfs[1:]
        else counts
    )


def _find_hot_keys(rows: DataFrame, on: str) -> pa.Table:
    """Return the keys that would fill half a shuffle partition, with their salt counts in ``salts``.

    The result is capped at twice the partition count. It is collected once and cached, so that
    every side and every retried task uses the same keys.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    cache = _hot_keys_cache.setdefault(rows, {})
    if (on, num_partitions) not in cache:
        target_size = _SAMPLES_PER_PARTITION * num_partitions
        estimated_rows = stored_bytes(rows) // _ESTIMATED_ROW_BYTES
        sample_size, top_keys = _most_frequent(
            rows, on, target_size / max(estimated_rows, target_size), 2 * num_partitions
        )
        if sample_size < target_size < estimated_rows:
            sample_size, top_keys = _most_frequent(
                rows,
                on,
                target_size / max(rows.count(), target_size),
                2 * num_partitions,
            )
        scaled_counts = pc.multiply(
            top_keys["count"], target_size / max(sample_size, target_size)
        )
        salt_counts = pc.ceil(pc.divide(scaled_counts, _SAMPLES_PER_SALT)).cast(
            pa.int32()
        )
        is_hot = pc.greater_equal(scaled_counts, _HOT_KEY_SAMPLE_THRESHOLD)
        cache[on, num_partitions] = pa.table(
            {_JOIN_KEY_COLUMN: top_keys[_JOIN_KEY_COLUMN], "salts": salt_counts}
        ).filter(is_hot)
    return cache[on, num_partitions]


def _most_frequent(
    rows: DataFrame, on: str, fraction: float, limit: int
) -> tuple[int, pa.Table]:
    """Sample ``rows`` and return the sample size and the most frequent keys with their ``count``."""
    sample_df = rows.select(column(on).alias(_JOIN_KEY_COLUMN)).sample(fraction, seed=0)
    counts_df = sample_df.rollup(_JOIN_KEY_COLUMN).agg(
        count("*").alias("count"), grouping(_JOIN_KEY_COLUMN).alias("is_total")
    )
    top_counts = (
        counts_df.orderBy(desc("is_total"), desc("count")).limit(1 + limit).toArrow()
    )
    return top_counts["count"][0].as_py() if top_counts else 0, top_counts[1:]


def _add_salts(
    rows: DataFrame, own_side: int, sides: range, salt_counts: DataFrame, on: str
) -> DataFrame:
    """Assign each row one salt for its own side and replicate it across all salts of the other sides."""
    row_hash = _deterministic_row_hash(rows)
    salted_df = rows.join(
        broadcast(salt_counts), column(on).eqNullSafe(col(_JOIN_KEY_COLUMN)), "left"
    ).drop(_JOIN_KEY_COLUMN)
    salted_df = salted_df.fillna(1, [_salt_count_column(side) for side in sides])
    for side in sides:
        num_salts = col(_salt_count_column(side))
        salt = (
            pmod(row_hash, num_salts)
            if side == own_side
            else explode(sequence(lit(0), num_salts - 1))
        )
        salted_df = salted_df.withColumn(_salt_column(side), salt)
    return salted_df


def _deterministic_row_hash(rows: DataFrame) -> Column:
    """Hash each row's partition ID and atomic columns, excluding variants.

    The partition ID spreads out identical rows from different partitions. Unlike a random value,
    the hash is stable across task retries.
    """
    atomic_cols = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.hash(spark_partition_id(), *atomic_cols)


def _salt_column(side: int) -> str:
    return f"_salt_{side}"


def _salt_count_column(side: int) -> str:
    return f"_salts_{side}"
