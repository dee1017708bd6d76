"""DuckDB SQL equivalents of the ``student_feed`` plans."""

from tablewright.plans.student_loads_sql import DEPARTMENT_TEXT_SCAN

WITH_ACCEPTED = f"""
WITH departments AS ({DEPARTMENT_TEXT_SCAN}),
accepted AS (SELECT c.*, d.name AS department_name FROM student_changes c JOIN departments d ON c.department = d.id)"""


def _unnest_outer(array: str, pos_alias: str, element_alias: str) -> str:
    return (
        f"unnest(CASE WHEN len({array}) > 0 THEN range(len({array})) ELSE [NULL] END)::INTEGER AS {pos_alias}, "
        f"unnest(CASE WHEN len({array}) > 0 THEN {array} ELSE [NULL] END) AS {element_alias}"
    )


STUDENT_CHANGES_FLATTEN = f"""
WITH by_phone AS (SELECT *, {_unnest_outer("contact.phones", "phone_pos", "phone")} FROM student_changes),
by_course AS (SELECT * EXCLUDE (courses), {_unnest_outer("courses", "courses_pos", "course")} FROM by_phone),
by_mark AS (SELECT *, {_unnest_outer("course.marks", "courses_marks_pos", "courses_marks")} FROM by_course),
by_day AS (SELECT *, {_unnest_outer("timetable", "timetable_pos", "starts")} FROM by_mark),
by_hour AS (SELECT *, {_unnest_outer("starts", "timetable_pos_2", "start_hour")} FROM by_day)
SELECT change_id, batch_no, changed_at, st_id, department, name, contact.email AS contact_email,
       courses_pos, timetable_pos, contact.address.city AS contact_address_city,
       contact.address.post_code AS contact_address_post_code, phone_pos AS contact_phones_pos,
       phone AS contact_phones, course."@code" AS courses_code, course."term name" AS courses_termname,
       course."credit-points" AS courses_creditpoints, course."attendance%" AS courses_attendance,
       timetable_pos_2, start_hour AS timetable, courses_marks_pos, courses_marks
FROM by_hour"""

STUDENT_CHANGES_DROP_ARRAYS = (
    "SELECT * EXCLUDE (courses, timetable) FROM student_changes"
)

STUDENT_CHILD_TABLES = """
WITH once AS (SELECT DISTINCT ON (change_id) * FROM student_changes),
listed AS (SELECT change_id, st_id, unnest(range(len(courses))) AS course_pos, unnest(courses) AS course FROM once)
SELECT change_id, st_id, course_pos::INTEGER AS course_pos, course."@code" AS course_code,
       course."term name" AS term_name, course."credit-points" AS credit_points,
       course."attendance%" AS attendance, coalesce(len(course.marks), 0)::INTEGER AS mark_count
FROM listed"""

DEPARTMENT_COURSE_SUMMARY = f"""{WITH_ACCEPTED},
latest AS (
    SELECT * FROM student_changes WHERE st_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY st_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
enrolments AS (
    SELECT st_id, d.name AS department_name, unnest(courses) AS course
    FROM latest JOIN (SELECT DISTINCT * FROM departments) d ON department = d.id)
SELECT department_name, course."@code" AS course_code, count(DISTINCT st_id) AS student_count,
       count(*) AS enrolment_count, coalesce(sum(list_count(course.marks)), 0)::BIGINT AS mark_count,
       sum(list_sum(course.marks)) / nullif(sum(list_count(course.marks)), 0) AS mean_mark
FROM enrolments WHERE course."@code" IS NOT NULL GROUP BY ALL"""

STUDENT_NESTED_UPSERT = f"""{WITH_ACCEPTED}
SELECT st_id, name, department_name, contact.email AS contact_email, contact.address.city AS contact_address_city,
       contact.address.post_code AS contact_address_post_code
FROM accepted
UNION ALL
SELECT *, NULL, NULL, NULL FROM students ANTI JOIN accepted USING (st_id)"""

STUDENT_UPSERT_KEEP_UNKNOWN = f"""{WITH_ACCEPTED}
SELECT st_id, c.name, d.name AS department_name, d.id IS NOT NULL AS department_known,
       CASE WHEN st_id IN (SELECT st_id FROM students) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM student_changes c LEFT JOIN departments d ON c.department = d.id
UNION ALL
SELECT *, NULL, 'kept' FROM students ANTI JOIN student_changes USING (st_id)"""

STUDENT_LATEST_UPSERT = f"""{WITH_ACCEPTED}
SELECT st_id, name, department_name, change_id, changed_at FROM accepted WHERE st_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY st_id ORDER BY changed_at DESC NULLS LAST, change_id DESC, department_name) = 1
UNION ALL
SELECT *, NULL, NULL FROM students ANTI JOIN accepted USING (st_id) WHERE st_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY st_id ORDER BY name NULLS LAST, department_name NULLS LAST) = 1"""

STUDENT_HISTORY_SCD2 = f"""{WITH_ACCEPTED},
edits AS (
    SELECT st_id, name, department_name, changed_at FROM accepted WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY st_id, changed_at ORDER BY change_id DESC, department_name NULLS LAST) = 1
    UNION ALL
    SELECT *, NULL FROM students
    QUALIFY row_number() OVER (PARTITION BY st_id ORDER BY name NULLS LAST, department_name NULLS LAST) = 1),
openings AS (
    SELECT * FROM edits WHERE st_id IS NOT NULL
    WINDOW w AS (PARTITION BY st_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
         OR department_name IS DISTINCT FROM lag(department_name) OVER w)
SELECT st_id, (row_number() OVER w)::INTEGER AS state_no, name, department_name, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM openings WINDOW w AS (PARTITION BY st_id ORDER BY changed_at NULLS FIRST)"""

STUDENT_STATE_AS_OF = f"""
SELECT * FROM ({STUDENT_HISTORY_SCD2})
WHERE coalesce(epoch(valid_from) <= epoch(TIMESTAMP '2025-03-24'), true)
  AND coalesce(epoch(valid_to) > epoch(TIMESTAMP '2025-03-24'), true)"""

DEPARTMENT_TRANSFERS = f"""{WITH_ACCEPTED},
steps AS (
    SELECT *, lag(department) OVER (PARTITION BY st_id ORDER BY changed_at, change_id) AS from_department
    FROM (SELECT DISTINCT st_id, changed_at, change_id, department FROM accepted)
    WHERE st_id IS NOT NULL AND changed_at IS NOT NULL)
SELECT from_department, department AS to_department, count(*) AS transfer_count,
       count(DISTINCT st_id) AS student_count, max(changed_at) AS last_transfer_at
FROM steps WHERE from_department <> department GROUP BY ALL"""

STUDENT_DUPLICATE_KEYS = """
SELECT translate(trim(st_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean_id,
       count(*) AS row_count, count(DISTINCT st_id) AS spelling_count,
       count(DISTINCT [name, department_name]) AS variant_count
FROM students WHERE trim(st_id, ' ') <> '' GROUP BY 1 HAVING count(*) > 1"""

STUDENT_DEPARTMENT_LOOKUP = f"{WITH_ACCEPTED} SELECT change_id, batch_no, st_id, name, department_name FROM accepted"

STUDENT_UNCHANGED_ROWS = (
    f"{WITH_ACCEPTED} SELECT * FROM students ANTI JOIN accepted USING (st_id)"
)
