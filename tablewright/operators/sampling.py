"""Reproducible stratified sampling with a fixed sample size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from tablewright.functions.names import column
from tablewright.runtime.sizes import shuffle_partitions

_MANTISSA_BITS = 53


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows from each group without replacement, keeping smaller groups in full.

    Adds ``sample_no`` (1-based) and ``group_rows``. Nulls form their own group, and duplicate rows
    are sampled individually. The result depends only on the seed and the data, not on partitioning
    or row order.

    Each copy of a row gets an exponentially distributed arrival time, and the earliest are
    selected. Only a row's earliest copies can be selected, and their times are generated from
    inter-arrival gaps, so even a row with billions of duplicates yields at most ``sample_size``
    candidates.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    columns = [column(name) for name in df.columns]
    row_hash = xxhash64(lit(seed), *columns, *(col.isNull() for col in columns))
    distinct_df = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_identity", row_hash)
    )
    candidates = distinct_df.withColumn(
        "_time",
        explode(
            _exponential_order_statistics(
                F.col("_identity"), F.col("_copies"), sample_size
            )
        ),
    )

    def take_earliest(input_df: DataFrame, *partition_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("_time", *columns)
        )
        return input_df.withColumn("sample_no", row_number).where(
            F.col("sample_no") <= sample_size
        )

    # Up to this threshold, Spark's window group limit already prunes each task's candidates before the shuffle.
    if sample_size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod("_identity", lit(shuffle_partitions(df.sparkSession)))
        candidates = take_earliest(candidates, column(group_col), salt)
    group_sizes = df.groupBy(column(group_col).alias("_group")).agg(
        count("*").alias("group_rows")
    )
    sample_df = take_earliest(candidates, column(group_col)).join(
        group_sizes, column(group_col).eqNullSafe(F.col("_group"))
    )
    return sample_df.select(*columns, "sample_no", "group_rows")


def _exponential_order_statistics(
    row_hash: Column, num_copies: Column, sample_size: int
) -> Column:
    """Return the ``sample_size`` smallest of ``num_copies`` independent exponential times (Renyi's representation)."""

    def append_next_time(times: Column, index: Column) -> Column:
        random_bits = shiftrightunsigned(xxhash64(row_hash, index), 64 - _MANTISSA_BITS)
        gap = -log((random_bits + 1) / float(2**_MANTISSA_BITS)) / (num_copies - index)
        return array_append(
            times, coalesce(try_element_at(times, lit(-1)), lit(0.0)) + gap
        )

    indices = sequence(lit(0), least(num_copies, lit(sample_size)) - 1)
    return aggregate(indices, array().cast("array<double>"), append_next_time)
