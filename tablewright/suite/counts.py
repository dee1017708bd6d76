"""Record count reports, which reveal missing or duplicated data even when a check passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    max_by,
    regr_slope,
    when,
    zeroifnull,
)

from tablewright.functions.dates import days_between
from tablewright.functions.nulls import all_not_null
from tablewright.operators.joins import skew_join
from tablewright.operators.ordered import Groups, GroupSum, RunningSum
from tablewright.runtime.scratch import materialize_if_needed
from tablewright.suite.outcomes import CASE_KEY, RUN_KEYS


def detect_count_drift(
    current: DataFrame, history: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Flag test cases whose latest count deviates from the historical median by more than the relative ``tolerance``."""
    latest_counts = (
        _get_run_record_counts(current)
        .groupBy(CASE_KEY)
        .agg(max_by("records", "run_time").alias("current_count"))
    )
    median = col("median_count")
    return latest_counts.join(_compute_medians(history), CASE_KEY, "left").select(
        CASE_KEY,
        "current_count",
        zeroifnull("history_runs").alias("history_runs"),
        median,
        (F.abs(col("current_count") - median) > F.abs(median) * tolerance).alias(
            "drifted"
        ),
    )


def fit_count_trend(history: DataFrame) -> DataFrame:
    """Fit a least-squares trend to the record counts of each test case with at least two runs.

    Return the daily growth and the forecast count one day after the last run.
    """
    runs = materialize_if_needed(_get_run_record_counts(history))
    last_runs = runs.groupBy(CASE_KEY).agg(F.max("run_time").alias("last_run"))
    # Measure time relative to the case's last run so that doubles retain microsecond precision.
    day_offset = days_between(col("last_run"), col("run_time"))
    is_constant = F.min("records") == F.max("records")
    slope = when(is_constant, 0.0).otherwise(regr_slope("records", day_offset))
    return (
        skew_join(runs, last_runs, on=CASE_KEY, unique=True)
        .groupBy(CASE_KEY)
        .agg(
            count("*").alias("run_count"),
            slope.alias("daily_growth"),
            (avg("records") + slope * (1 - avg(day_offset))).alias("forecast_count"),
        )
        .where(col("run_count") > 1)
    )


def _get_run_record_counts(results: DataFrame) -> DataFrame:
    return (
        results.where(all_not_null(*RUN_KEYS, "records_count"))
        .groupBy(RUN_KEYS)
        .agg(F.max("records_count").alias("records"))
    )


def _compute_medians(results: DataFrame) -> DataFrame:
    """Compute exact medians by rank, since Spark's built-in aggregate would hold all of a case's values in memory."""
    case_groups = Groups.of(
        _get_run_record_counts(results), CASE_KEY, keys_like=results
    )
    ranked_df = case_groups.scan(
        ["records", "run_time"], place=RunningSum(lit(1)), runs=GroupSum(lit(1))
    ).rows()
    median_rows = ranked_df.where(
        (2 * col("place")).between(col("runs"), col("runs") + 2)
    )
    return median_rows.groupBy(CASE_KEY).agg(
        F.max("runs").alias("history_runs"), avg("records").alias("median_count")
    )
