"""Compute the status of each test case and update it incrementally from new runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, when

from tablewright.functions.nulls import all_not_null
from tablewright.operators.joins import anti_join, skew_join
from tablewright.operators.stack import union_all
from tablewright.runtime.scratch import materialize
from tablewright.suite.outcomes import CASE_KEY, aggregate_run_outcomes
from tablewright.warehouse.logs import TimeLog


def compute_case_status(runs: DataFrame) -> DataFrame:
    """Return each test case's last run, last pass and failure count since that pass. Scans ``runs`` twice."""
    return _aggregate_status(runs.withColumn("weight", lit(1)))


def update_case_status(
    status_df: DataFrame, new_runs: DataFrame, run_log: TimeLog
) -> DataFrame:
    """Return the statuses updated with ``new_runs``, which must already be in ``run_log``.

    A case with no late-arriving runs is updated incrementally from its current status. Other cases are
    recomputed from their last pass, or from the beginning if a late row turns that pass into a failure.
    """
    invalidates_pass = col("failed") & col("run_time").eqNullSafe(col("last_passed_at"))
    late_runs = skew_join(new_runs, status_df, on=CASE_KEY, unique=True).where(
        col("run_time") <= col("last_run_at")
    )
    recompute_from = when(~bool_or(invalidates_pass), F.max("last_passed_at"))
    late_cases = materialize(
        late_runs.groupBy(CASE_KEY).agg(recompute_from.alias("since"))
    )
    runs = aggregate_run_outcomes(run_log.since(late_cases)).union(
        anti_join(new_runs, late_cases, CASE_KEY)
    )
    summarized_runs = _status_to_runs(anti_join(status_df, late_cases, CASE_KEY))
    return _aggregate_status(
        materialize(union_all([runs.withColumn("weight", lit(1)), summarized_runs]))
    )


def _status_to_runs(status_df: DataFrame) -> DataFrame:
    """Unpivot each status into at most two runs: the last pass and a failure weighted by ``open_failures``."""
    unpivot_expr = expr(
        "stack(2, last_passed_at, false, 1L, last_run_at, true, open_failures)"
    )
    weighted_runs = status_df.select(
        CASE_KEY, unpivot_expr.alias("run_time", "failed", "weight")
    )
    return weighted_runs.where(all_not_null("run_time") & (col("weight") > 0))


def _aggregate_status(runs: DataFrame) -> DataFrame:
    last_passes = (
        runs.where(~col("failed"))
        .groupBy(CASE_KEY)
        .agg(F.max("run_time").alias("last_passed_at"))
    )
    is_open_failure = col("last_passed_at").isNull() | (
        col("run_time") > col("last_passed_at")
    )
    return (
        skew_join(runs, last_passes, on=CASE_KEY, how="left", unique=True)
        .groupBy(CASE_KEY)
        .agg(
            F.max("run_time").alias("last_run_at"),
            bool_or(is_open_failure).alias("is_failing"),
            F.max("last_passed_at").alias("last_passed_at"),
            F.sum(when(is_open_failure, col("weight")).otherwise(0)).alias(
                "open_failures"
            ),
        )
    )
