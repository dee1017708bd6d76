"""Equivalent DuckDB SQL for the ``student_versions`` plans. Every version is computed as a full snapshot."""

from tablewright.plans.student_feed_sql import WITH_ACCEPTED

_WITH_VERSIONS = f"""{WITH_ACCEPTED},
versions AS (
    SELECT (row_number() OVER (ORDER BY batch_no))::INTEGER AS version_no, batch_no
    FROM (SELECT DISTINCT batch_no FROM student_changes)
    UNION ALL SELECT 0, NULL),
brought AS (
    SELECT st_id, name, department_name, version_no AS brought_in FROM accepted JOIN versions USING (batch_no)
    UNION ALL SELECT *, 0 FROM students),
contents AS (
    SELECT v.version_no, b.* FROM versions v JOIN brought b ON b.brought_in <= v.version_no
    QUALIFY st_id IS NULL OR brought_in = max(brought_in) OVER (PARTITION BY v.version_no, st_id))"""

STUDENT_VERSION_ROLLBACK = f"""{WITH_ACCEPTED},
brought AS (
    SELECT st_id, name, department_name, batch_no FROM accepted WHERE batch_no <> 3
    UNION ALL SELECT *, NULL FROM students)
SELECT * FROM brought
QUALIFY st_id IS NULL OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY st_id)"""

STUDENT_VERSION_RETENTION = f"""{_WITH_VERSIONS}
SELECT version_no, batch_no, count(brought_in) AS row_count, count(DISTINCT st_id) AS student_count,
       version_no = max(version_no) OVER () AS is_current, version_no > max(version_no) OVER () - 3 AS is_kept
FROM versions LEFT JOIN contents USING (version_no) GROUP BY version_no, batch_no"""

STUDENT_VERSION_DIFF = f"""{_WITH_VERSIONS},
signed AS (
    SELECT version_no, st_id, name, department_name, 1 AS step FROM contents
    UNION ALL SELECT version_no + 1, st_id, name, department_name, -1 FROM contents)
SELECT version_no, st_id, name, department_name, sum(step)::BIGINT AS row_change
FROM signed SEMI JOIN versions USING (version_no) WHERE version_no > 0 GROUP BY ALL HAVING sum(step) <> 0"""

DEPARTMENT_HEADCOUNT_BY_VERSION = f"""{_WITH_VERSIONS},
counted AS (
    SELECT version_no, department_name, count(*) AS held, count(DISTINCT st_id) AS heads FROM contents GROUP BY ALL),
paired AS (
    SELECT *, 0 AS heads_before FROM counted
    UNION ALL SELECT version_no + 1, department_name, 0, 0, heads FROM counted)
SELECT version_no, department_name, sum(held)::BIGINT AS row_count, sum(heads)::BIGINT AS student_count,
       CASE WHEN version_no > 0 THEN sum(heads - heads_before)::BIGINT END AS student_change
FROM paired SEMI JOIN versions USING (version_no) GROUP BY version_no, department_name"""

STUDENT_LOAD_RECONCILIATION = f"""{_WITH_VERSIONS},
received AS (
    SELECT batch_no, count(*) AS rows_received, count(*) - count(d.id) AS rows_rejected
    FROM student_changes LEFT JOIN (SELECT DISTINCT id FROM departments) d ON department = d.id GROUP BY ALL),
added AS (SELECT brought_in AS version_no, count(*) AS n, count(DISTINCT st_id) AS ids FROM brought GROUP BY ALL),
replaced AS (
    SELECT c.version_no + 1 AS version_no, count(*) AS n, count(DISTINCT st_id) AS ids
    FROM contents c SEMI JOIN brought b ON b.st_id = c.st_id AND b.brought_in = c.version_no + 1 GROUP BY ALL),
sizes AS (SELECT version_no, count(*) AS n FROM contents GROUP BY ALL)
SELECT batch_no, rows_received, rows_rejected, coalesce(added.n, 0) AS rows_added,
       coalesce(replaced.ids, 0) AS keys_updated, coalesce(added.ids, 0) - coalesce(replaced.ids, 0) AS keys_inserted,
       coalesce(earlier.n, 0) AS rows_before, coalesce(replaced.n, 0) AS rows_replaced,
       coalesce(later.n, 0) AS rows_after
FROM received JOIN versions v USING (batch_no)
LEFT JOIN added ON added.version_no = v.version_no
LEFT JOIN replaced ON replaced.version_no = v.version_no
LEFT JOIN sizes earlier ON earlier.version_no = v.version_no - 1
LEFT JOIN sizes later ON later.version_no = v.version_no"""
