"""Equivalent DuckDB SQL for the ``student_loads`` plans that need no XML parser."""

DEPARTMENT_TEXT_SCAN = """
SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS INTEGER) END AS id,
       fields[2] AS name
FROM (SELECT string_split(line_text, ',') AS fields FROM department_lines)"""

STUDENT_DELIVERY_AUDIT = """
SELECT file_name, batch_no, arrived_at, strlen(xml_text) AS byte_count,
       EXISTS (SELECT 1 FROM student_deltas n WHERE n.batch_no > d.batch_no AND n.arrived_at < d.arrived_at) AS is_late,
       CASE WHEN xml_text <> '' AND row_number() OVER copies > 1 THEN first_value(file_name) OVER copies END AS copy_of
FROM student_deltas d
WINDOW copies AS (PARTITION BY xml_text ORDER BY arrived_at, file_name)"""
