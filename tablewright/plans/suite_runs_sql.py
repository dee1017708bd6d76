"""Equivalent DuckDB SQL for the ``suite_runs`` plans that do not depend on the contents of SQL files."""

SUITE_ARCHIVE_AND_RESET = """
SELECT 'history' AS table_role, * FROM suite_history UNION ALL SELECT 'history', * FROM suite_results"""

SUITE_TABLES_SETUP = """
SELECT table_role, unnest([1, 2, 3, 4, 5, 6]) AS column_no,
       unnest(['test_case_id', 'test_scenario', 'records_count', 'expected_result', 'test_result', 'run_time'])
           AS column_name,
       unnest(['string', 'string', 'int', 'string', 'string', 'timestamp']) AS data_type, row_count
FROM (SELECT 'current' AS table_role, count(*) AS row_count FROM suite_results
      UNION ALL SELECT 'history', count(*) FROM suite_history)"""

SUITE_HISTORY_COMPACTION = """
SELECT *, make_timestamp(epoch_us(run_time))::DATE AS run_date, count(*) AS copies FROM suite_history GROUP BY ALL"""
