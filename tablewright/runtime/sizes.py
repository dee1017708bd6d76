"""Size checks for choosing between a simple plan and a skew-resistant one.

Sizes are compared with the session's ``spark.sql.autoBroadcastJoinThreshold``. With broadcast joins
disabled, no DataFrame counts as small and every operator takes its large-data path.
"""

import math

from pyspark.sql import DataFrame, Row, SparkSession

# Less input than this does not justify the overhead of a task or its output file.
_MIN_BYTES_PER_TASK = 1024 * 1024
_MAX_SKETCHES = 16_384


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's stored inputs, based on file listings and catalog statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's entire input fits in one task, so that key skew is not a concern."""
    return (
        stored_bytes(df) <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def has_explode(df: DataFrame) -> bool:
    """Return whether the plan explodes arrays, in which case its output can exceed its input and any size estimate."""
    generate_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    ).GENERATE()
    return df._jdf.queryExecution().analyzed().containsPattern(generate_pattern)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is reliable and within the broadcast threshold."""
    if df.isStreaming or has_explode(df):
        return False
    estimated_bytes = _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())
    return (
        estimated_bytes <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per file scan partition."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def estimate_task_count(df: DataFrame, max_tasks: int) -> int:
    """Estimate a task count from a DataFrame's input size, capped at ``max_tasks``."""
    return max(1, min(max_tasks, math.ceil(stored_bytes(df) / _MIN_BYTES_PER_TASK)))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the scan is too small to use all cores."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if stored_bytes(df) >= num_cores * _get_sql_conf(spark).filesOpenCostInBytes():
        return df
    num_tasks = estimate_task_count(df, num_cores)
    return df.repartition(num_tasks) if num_tasks > 1 else df


def compact_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame so that rewrites do not accumulate small files; return a large one unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(estimate_task_count(df, num_cores)) if is_small(df) else df


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the number of partitions, since a single task has to merge all of their sketches."""
    return df.coalesce(_MAX_SKETCHES)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
