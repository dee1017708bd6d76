"""Reports on the pass/fail outcomes of checks.

A run is the set of rows with the same test case and run time. Every report first aggregates rows to
runs, so it is not distorted by a check with millions of rows or a nightly run archived twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from tablewright.functions.dates import utc_date
from tablewright.functions.nulls import all_not_null
from tablewright.operators.ordered import Groups, Lag, RunningSum

CASE_KEY = "test_case_id"
RUN_KEYS = [CASE_KEY, "run_time"]


def is_row_failed() -> Column:
    """Return a predicate that is true when the expected and actual results differ or either is null."""
    return coalesce(col("expected_result") != col("test_result"), lit(True))


def get_row_outcomes(results: DataFrame) -> DataFrame:
    """Return the run keys and a ``failed`` flag for each result row with non-null keys."""
    return results.where(all_not_null(*RUN_KEYS)).select(
        *RUN_KEYS, is_row_failed().alias("failed")
    )


def aggregate_run_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes to one row per run, marked ``failed`` if any of its rows failed."""
    return outcomes.groupBy(RUN_KEYS).agg(bool_or("failed").alias("failed"))


def get_runs(results: DataFrame) -> DataFrame:
    """Aggregate result rows to one outcome per run."""
    return aggregate_run_outcomes(get_row_outcomes(results))


def group_runs_by_case(results: DataFrame) -> Groups:
    """Aggregate result rows to runs and group them by test case for ordered scans."""
    return Groups.of(get_runs(results), CASE_KEY, keys_like=results)


def detect_regressions(current: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each test case's latest current and historical runs and classify the change as a ``verdict``."""

    def get_latest_runs(results: DataFrame, prefix: str) -> DataFrame:
        last_run_at = F.max("run_time")
        last_failed_at = F.max(_run_time_when(col("failed")))
        aggregates = last_run_at.alias(f"{prefix}_run_time"), last_failed_at.eqNullSafe(
            last_run_at
        ).alias(f"{prefix}_failed")
        return get_row_outcomes(results).groupBy(CASE_KEY).agg(*aggregates)

    current_failed = col("current_failed")
    previous_failed = col("previous_failed")
    verdict = (
        when(previous_failed.isNull(), "new")
        .when(current_failed.isNull(), "not_run")
        .when(current_failed & previous_failed, "still_failing")
        .when(current_failed, "regressed")
        .when(previous_failed, "fixed")
        .otherwise("still_passing")
    )
    joined_df = get_latest_runs(current, "current").join(
        get_latest_runs(history, "previous"), CASE_KEY, "full"
    )
    return joined_df.select(
        CASE_KEY,
        "current_run_time",
        "previous_run_time",
        current_failed,
        previous_failed,
        verdict.alias("verdict"),
    )


def compute_daily_pass_rate(results: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the pass rate for each UTC day with a run, and the trailing rate over ``window_days`` calendar days."""
    daily_counts = (
        get_runs(results)
        .groupBy(utc_date(col("run_time")).alias("day"))
        .agg(
            count("*").alias("runs"),
            count_if("failed").alias("failures"),
            count_distinct(CASE_KEY).alias("cases"),
        )
    )

    def sum_for_day(column_name: str) -> Column:
        return F.sum(when(col("age") == 0, col(column_name)))

    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("run_date"))
        .agg(
            sum_for_day("runs").alias("run_count"),
            sum_for_day("failures").alias("failed_count"),
            sum_for_day("cases").alias("case_count"),
            (
                (sum_for_day("runs") - sum_for_day("failures")) / sum_for_day("runs")
            ).alias("pass_rate"),
            ((F.sum("runs") - F.sum("failures")) / F.sum("runs")).alias(
                "week_pass_rate"
            ),
        )
        .where(all_not_null("run_count"))
    )


def find_flaky_cases(results: DataFrame) -> DataFrame:
    """Find test cases that have both passed and failed, and measure how often their outcome flips."""
    outcome_changed = col("failed") != col("failed_before")
    return (
        group_runs_by_case(results)
        .scan(["run_time"], failed_before=Lag("failed"))
        .rows()
        .groupBy(CASE_KEY)
        .agg(
            count("*").alias("run_count"),
            count_if("failed").alias("failed_count"),
            count_if(outcome_changed).alias("flip_count"),
            try_divide(count_if(outcome_changed), count("failed_before")).alias(
                "flip_rate"
            ),
            F.max(_run_time_when(outcome_changed)).alias("last_flip_at"),
        )
        .where(col("flip_count") > 0)
    )


def find_failure_streaks(results: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs, with its recovery time, if any."""
    failed = col("failed")
    passed_flag = (~failed).cast("int")
    # Gaps and islands: a streak's runs and the pass that ends it have the same number of preceding passes.
    return (
        group_runs_by_case(results)
        .scan(["run_time"], passes=RunningSum(passed_flag))
        .rows()
        .groupBy(CASE_KEY, (col("passes") - passed_flag).alias("passes_before"))
        .agg(
            F.min(_run_time_when(failed)).alias("first_failed_at"),
            F.max(_run_time_when(failed)).alias("last_failed_at"),
            count_if(failed).alias("failed_runs"),
            F.max(_run_time_when(~failed)).alias("recovered_at"),
        )
        .where(col("failed_runs") > 0)
        .drop("passes_before")
    )


def _run_time_when(condition: Column) -> Column:
    return when(condition, col("run_time"))
