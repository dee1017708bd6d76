"""Equivalent DuckDB SQL for the ``suite_reports`` plans."""


def runs_sql(results_table: str) -> str:
    """Build a subquery that aggregates a results table to one row per test case run."""
    return f"""(
    SELECT test_case_id, run_time,
           bool_or(expected_result IS NULL OR test_result IS NULL OR expected_result <> test_result) AS failed
    FROM {results_table} WHERE test_case_id IS NOT NULL AND run_time IS NOT NULL GROUP BY ALL)"""


def _run_record_counts_sql(results_table: str) -> str:
    return f"""(
    SELECT test_case_id, run_time, max(records_count) AS records FROM {results_table}
    WHERE test_case_id IS NOT NULL AND run_time IS NOT NULL AND records_count IS NOT NULL GROUP BY ALL)"""


_ALL_RUNS = runs_sql(
    "(SELECT * FROM suite_history UNION ALL SELECT * FROM suite_results)"
)

SUITE_REGRESSIONS = f"""
WITH latest AS (
    SELECT test_case_id, max(run_time) AS current_run_time, arg_max(failed, run_time) AS current_failed
    FROM {runs_sql("suite_results")} GROUP BY ALL),
archived AS (
    SELECT test_case_id, max(run_time) AS previous_run_time, arg_max(failed, run_time) AS previous_failed
    FROM {runs_sql("suite_history")} GROUP BY ALL)
SELECT test_case_id, current_run_time, previous_run_time, current_failed, previous_failed,
       CASE WHEN previous_run_time IS NULL THEN 'new' WHEN current_run_time IS NULL THEN 'not_run'
            WHEN current_failed AND NOT previous_failed THEN 'regressed'
            WHEN previous_failed AND NOT current_failed THEN 'fixed'
            WHEN current_failed THEN 'still_failing' ELSE 'still_passing' END AS verdict
FROM latest FULL JOIN archived USING (test_case_id)"""

SUITE_DAILY_PASS_RATE = f"""
WITH daily AS (
    SELECT make_timestamp(epoch_us(run_time))::DATE AS run_date, count(*) AS run_count,
           count(*) FILTER (failed) AS failed_count, count(DISTINCT test_case_id) AS case_count
    FROM {_ALL_RUNS} GROUP BY ALL)
SELECT *, (run_count - failed_count) / run_count AS pass_rate,
       sum(run_count - failed_count) OVER w / sum(run_count) OVER w AS week_pass_rate
FROM daily WINDOW w AS (ORDER BY run_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

SUITE_FLAKY_CASES = f"""
SELECT test_case_id, count(*) AS run_count, count(*) FILTER (failed) AS failed_count,
       count(*) FILTER (flipped) AS flip_count, count(*) FILTER (flipped) / (count(*) - 1) AS flip_rate,
       max(run_time) FILTER (flipped) AS last_flip_at
FROM (SELECT *, failed <> lag(failed) OVER (PARTITION BY test_case_id ORDER BY run_time) AS flipped FROM {_ALL_RUNS})
GROUP BY test_case_id HAVING bool_or(failed) AND NOT bool_and(failed)"""

SUITE_FAILURE_STREAKS = f"""
WITH followed AS (
    SELECT *, min(run_time) FILTER (NOT failed) OVER (PARTITION BY test_case_id ORDER BY run_time DESC) AS recovered_at
    FROM {_ALL_RUNS})
SELECT test_case_id, min(run_time) AS first_failed_at, max(run_time) AS last_failed_at, count(*) AS failed_runs,
       recovered_at
FROM followed WHERE failed GROUP BY ALL"""

SUITE_COUNT_DRIFT = f"""
WITH latest AS (
    SELECT test_case_id, arg_max(records, run_time) AS current_count
    FROM {_run_record_counts_sql("suite_results")} GROUP BY ALL),
usual AS (
    SELECT test_case_id, count(*) AS runs, median(records::DOUBLE) AS median_count
    FROM {_run_record_counts_sql("suite_history")} GROUP BY ALL)
SELECT test_case_id, current_count, coalesce(runs, 0) AS history_runs, median_count,
       abs(current_count - median_count) > 0.5 * abs(median_count) AS drifted
FROM latest LEFT JOIN usual USING (test_case_id)"""

SUITE_COUNT_TREND = f"""
WITH points AS (
    SELECT *, (epoch_us(run_time) - max(epoch_us(run_time)) OVER (PARTITION BY test_case_id)) / 86400e6 AS x
    FROM {_run_record_counts_sql("suite_history")})
SELECT test_case_id, count(*) AS run_count, regr_slope(records, x) AS daily_growth,
       regr_intercept(records, x) + regr_slope(records, x) AS forecast_count
FROM points GROUP BY test_case_id HAVING count(*) > 1"""
