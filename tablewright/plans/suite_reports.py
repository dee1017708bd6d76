"""Plans that report on the suite's results over time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.dataset import read_table
from tablewright.suite import counts, outcomes
from tablewright.suite.prediction import predict_failures

TRAINING_CUTOFF = datetime(2025, 3, 31, tzinfo=UTC)


def suite_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which test cases regressed or were fixed since their last archived run."""
    return outcomes.detect_regressions(
        _read_current_results(spark, data_dir), _read_history(spark, data_dir)
    )


def suite_daily_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day pass rates."""
    return outcomes.compute_daily_pass_rate(_read_all_results(spark, data_dir))


def suite_flaky_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each test case flips between passing and failing."""
    return outcomes.find_flaky_cases(_read_all_results(spark, data_dir))


def suite_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streaks of consecutive failures for each test case."""
    return outcomes.find_failure_streaks(_read_all_results(spark, data_dir))


def suite_count_drift(
    spark: SparkSession, data_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Flag checks whose latest record count deviates from the historical median beyond a relative ``tolerance``."""
    return counts.detect_count_drift(
        _read_current_results(spark, data_dir),
        _read_history(spark, data_dir),
        tolerance,
    )


def suite_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each check's record count and forecast the next day's count."""
    return counts.fit_count_trend(_read_history(spark, data_dir))


def suite_failure_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each run at or after ``cutoff``, training on earlier runs."""
    return predict_failures(_read_all_results(spark, data_dir), cutoff)


def _read_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "suite_results")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "suite_history")


def _read_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_history(spark, data_dir).union(_read_current_results(spark, data_dir))
