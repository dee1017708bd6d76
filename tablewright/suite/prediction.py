"""Predict the probability that each check fails on its next run.

Each test case is modeled as a two-state Markov chain, with separate failure probabilities after a pass
and after a failure. The training runs provide a suite-wide prior, which each case's own history
gradually outweighs. This distinguishes flaky cases from consistently failing ones.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tablewright.operators.ordered import Groups, Lag, RunningSum
from tablewright.runtime.scratch import materialize_if_needed
from tablewright.suite.outcomes import CASE_KEY, RUN_KEYS, group_runs_by_case

# Weight of the suite-wide prior, as an equivalent number of a test case's own runs.
_PRIOR_RUNS = 4


def predict_failures(results: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each run at or after ``cutoff`` with a ``failure_probability`` estimated from earlier runs."""
    failed_flag = col("failed").cast("int")
    is_training = col("run_time") < lit(cutoff)
    runs = materialize_if_needed(
        group_runs_by_case(results)
        .scan(["run_time"], failed_before=Lag("failed"))
        .rows()
    )
    prior = _suite_failure_probability(runs.where(is_training))
    state_groups = Groups.of(
        runs.withColumn("situation", struct(CASE_KEY, "failed_before")), "situation"
    )
    running_counts = state_groups.scan(
        ["run_time"], seen=RunningSum(lit(1)), failures=RunningSum(failed_flag)
    ).rows()
    probability = (col("failures") - failed_flag + _PRIOR_RUNS * prior) / (
        col("seen") - 1 + _PRIOR_RUNS
    )
    return running_counts.where(~is_training).select(
        *RUN_KEYS, "failed", probability.alias("failure_probability")
    )


def _suite_failure_probability(training_runs: DataFrame) -> Column:
    """Return the smoothed suite-wide failure rate given a row's previous outcome: failure, pass or none (first run)."""
    rates = dict(
        training_runs.groupBy("failed_before")
        .agg((count_if("failed") + 1) / (count("*") + 2))
        .collect()
    )
    failed_before = col("failed_before")
    return (
        when(failed_before, rates.get(True, 0.5))
        .when(~failed_before, rates.get(False, 0.5))
        .otherwise(rates.get(None, 0.5))
    )
