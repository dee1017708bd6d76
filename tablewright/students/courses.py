"""Normalize the change feed's arrays into child tables and aggregate course statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    count_distinct,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
    zip_with,
)

from tablewright.functions.nulls import all_not_null
from tablewright.functions.ordering import desc_sort_key, timestamp_desc_sort_key
from tablewright.operators.merge import first_per_key
from tablewright.operators.nested import flatten
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.runtime.session import run_concurrently
from tablewright.students.departments import with_department_name
from tablewright.students.records import KEY
from tablewright.warehouse.catalog import Warehouse, save_new_table


def split_changes(changes: DataFrame) -> dict[str, DataFrame]:
    """Split changes into a parent table without arrays and one child table per array, keyed by ``change_id`` and position."""
    courses = changes.select(
        "change_id", KEY, posexplode("courses").alias("course_pos", "course")
    )
    days = changes.select(
        "change_id", posexplode("timetable").alias("day_pos", "hours")
    )
    course = col("course")
    return {
        "changes": flatten(changes, explode_arrays=False),
        "phones": changes.select(
            "change_id", posexplode("contact.phones").alias("phone_pos", "phone")
        ),
        "courses": courses.select(
            "change_id",
            KEY,
            "course_pos",
            course["@code"].alias("course_code"),
            course["term name"].alias("term_name"),
            course["credit-points"].alias("credit_points"),
            course["attendance%"].alias("attendance"),
            zeroifnull(array_size(course["marks"])).alias("mark_count"),
        ),
        "marks": courses.select(
            "change_id",
            "course_pos",
            posexplode(course["marks"]).alias("mark_pos", "mark"),
        ),
        "timetable": days.select(
            "change_id", "day_pos", posexplode("hours").alias("hour_pos", "hour")
        ),
    }


@freeing_scratch()
def write_child_tables(
    warehouse: Warehouse, changes: DataFrame, prefix: str = "student_"
) -> dict[str, DataFrame]:
    """Deduplicate changes by ``change_id``, save the tables from ``split_changes``, and read them back."""
    tables = split_changes(materialize(changes.dropDuplicates(["change_id"])))
    saved_tables = run_concurrently(
        warehouse.spark,
        lambda name: save_new_table(tables[name], warehouse.table_name(prefix + name)),
        tables,
    )
    return dict(zip(tables, saved_tables, strict=True))


def summarize_courses(changes: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate students, enrolments and marks per department and course, using each student's latest record."""

    def build_course_stats(code: Column, marks: Column) -> Column:
        non_null_marks = array_compact(marks)
        total = aggregate(
            non_null_marks, lit(0).cast("bigint"), lambda acc, mark: acc + mark
        )
        count = zeroifnull(array_size(non_null_marks))
        return struct(
            code.alias("course_code"), count.alias("marks"), total.alias("total")
        )

    # Pre-aggregate marks within each record so that only three values per course are shuffled.
    courses = zip_with(
        col("courses")["@code"], col("courses")["marks"], build_course_stats
    ).alias("courses")
    records = changes.where(all_not_null(KEY)).select(
        KEY, "changed_at", "change_id", "department", courses
    )
    latest = first_per_key(
        records,
        [KEY],
        timestamp_desc_sort_key(col("changed_at")),
        desc_sort_key(col("change_id")),
    )
    return (
        with_department_name(latest, departments.distinct())
        .select(KEY, "department_name", inline("courses"))
        .where(all_not_null("course_code"))
        .groupBy("department_name", "course_code")
        .agg(
            count_distinct(KEY).alias("student_count"),
            F.count("*").alias("enrolment_count"),
            F.sum("marks").alias("mark_count"),
            try_divide(F.sum("total"), F.sum("marks")).alias("mean_mark"),
        )
    )
