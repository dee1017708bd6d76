"""DuckDB SQL equivalents for the final output of the ``streams`` plans that do not require XML parsing."""

from tablewright.plans.customers_sql import WITH_RESOLVED
from tablewright.plans.suite_reports_sql import runs_sql

STREAM_CUSTOMER_RESOLUTION = f"{WITH_RESOLVED} SELECT * FROM resolved"

STREAM_DEPARTMENT_ACTIVITY = """
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, department,
       count(DISTINCT change_id) AS change_count, max(changed_at) AS last_changed_at, max(batch_no) AS last_batch_no
FROM student_changes WHERE changed_at IS NOT NULL GROUP BY ALL"""

STREAM_SUITE_CASE_STATUS = f"""
WITH marked AS (
    SELECT *, max(run_time) FILTER (NOT failed) OVER (PARTITION BY test_case_id) AS last_passed_at
    FROM {runs_sql("suite_history")})
SELECT test_case_id, max(run_time) AS last_run_at, arg_max(failed, run_time) AS is_failing, last_passed_at,
       count(*) FILTER (last_passed_at IS NULL OR run_time > last_passed_at) AS open_failures
FROM marked GROUP BY test_case_id, last_passed_at"""
