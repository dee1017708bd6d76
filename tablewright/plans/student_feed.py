"""Plans that reshape the nested change feed, merge it into the students table and report on it."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.operators.joins import anti_join
from tablewright.operators.merge import require_unique
from tablewright.operators.nested import drop_arrays, flatten
from tablewright.operators.sampling import sample_per_group
from tablewright.plans.staging import StagingWarehouse, read_departments, read_feed
from tablewright.runtime.scratch import freeing_scratch
from tablewright.runtime.sizes import repartition_for_parallelism
from tablewright.sources.dataset import read_table
from tablewright.students.courses import summarize_courses, write_child_tables
from tablewright.students.departments import with_department_name
from tablewright.students.history import (
    StudentHistory,
    count_transfers,
    edits_from_feed,
    edits_from_table,
)
from tablewright.students.identity import match_newcomers, merge_matched
from tablewright.students.merges import (
    merge_keeping_unknown,
    merge_latest,
    merge_with_contacts,
)
from tablewright.students.records import KEY, STUDENT_COLUMNS
from tablewright.students.table_checks import find_duplicate_keys, estimate_overlap
from tablewright.warehouse.catalog import Warehouse

LOOKUP_TIME = datetime(2025, 3, 24, tzinfo=UTC)


def student_changes_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the change feed into scalar columns, with one row per combination of array elements."""
    return flatten(repartition_for_parallelism(_read_changes(spark, data_dir)))


def student_changes_drop_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the top-level array columns from the change feed."""
    return drop_arrays(_read_changes(spark, data_dir))


@freeing_scratch()
def student_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed as a parent table and one child table per array, and return the courses table."""
    return write_child_tables(Warehouse.scratch(spark), _read_changes(spark, data_dir))[
        "courses"
    ]


def department_course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enrolment and marks per department and course."""
    return summarize_courses(
        _read_changes(spark, data_dir), read_departments(spark, data_dir)
    )


def student_department_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes eligible for merging, with department codes replaced by names."""
    changes = _read_changes(spark, data_dir).select(
        "change_id", "batch_no", KEY, "name", "department"
    )
    return with_department_name(changes, read_departments(spark, data_dir)).drop(
        "department"
    )


def student_unchanged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student rows that no accepted change would replace."""
    students, changes, departments = read_feed(spark, data_dir)
    return anti_join(
        students,
        with_department_name(changes.select(KEY, "department"), departments),
        KEY,
    )


@freeing_scratch()
def student_nested_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the students table, adding contact columns, and publish the result."""
    table = StagingWarehouse(spark, data_dir).versioned("students")
    merged = merge_with_contacts(
        table.read(), _read_changes(spark, data_dir), read_departments(spark, data_dir)
    )
    return table.publish(merged)


@freeing_scratch()
def student_upsert_keep_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all changes, including those with unknown departments, and publish each row with its merge action."""
    table = StagingWarehouse(spark, data_dir).versioned("students")
    merged = merge_keeping_unknown(
        table.read(), _read_changes(spark, data_dir), read_departments(spark, data_dir)
    )
    return table.publish(merged)


@freeing_scratch()
def student_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest record for each student after validating key uniqueness."""
    table = StagingWarehouse(spark, data_dir).versioned("students")
    merged = merge_latest(
        table.read(), _read_changes(spark, data_dir), read_departments(spark, data_dir)
    )
    return table.publish(merged, check=partial(require_unique, key=KEY))


def student_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history without the latest batch, then merge that batch incrementally."""
    students, changes, departments = read_feed(spark, data_dir)
    is_latest_batch = col("batch_no") == lit(changes.agg(F.max("batch_no")).first()[0])
    history = StudentHistory(Warehouse.scratch(spark))
    history.merge(
        edits_from_table(students).union(
            edits_from_feed(changes.where(~is_latest_batch), departments)
        )
    )
    return history.merge(edits_from_feed(changes.where(is_latest_batch), departments))


def student_state_as_of(
    spark: SparkSession, data_dir: str, time: datetime = LOOKUP_TIME
) -> DataFrame:
    """Build the SCD Type 2 history and return each student's state as of ``time``."""
    students, changes, departments = read_feed(spark, data_dir)
    history = StudentHistory(Warehouse.scratch(spark))
    history.merge(
        edits_from_table(students).union(edits_from_feed(changes, departments))
    )
    return history.as_of(time)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student transfers by source and destination department."""
    return count_transfers(
        _read_changes(spark, data_dir), read_departments(spark, data_dir)
    )


def student_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate student IDs, ignoring case and surrounding spaces."""
    return find_duplicate_keys(read_table(spark, data_dir, "students"))


def approx_delta_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many students each batch would update and insert."""
    return estimate_overlap(
        _read_changes(spark, data_dir), read_table(spark, data_dir, "students")
    )


def student_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample, stratified by department, for manual review."""
    sample = sample_per_group(
        read_table(spark, data_dir, "students"), "department_name", size, seed
    )
    return sample.select(
        "department_name",
        "sample_no",
        KEY,
        "name",
        col("group_rows").alias("department_rows"),
    )


def student_identity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely matches among existing students for unknown IDs in the change feed."""
    return match_newcomers(
        read_table(spark, data_dir, "students"),
        student_department_lookup(spark, data_dir),
    )


def student_returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match manually entered enrolments with unknown IDs to returning students, even if the department is unknown."""
    students = read_table(spark, data_dir, "students")
    enrolments = read_table(spark, data_dir, "student_returns")
    return match_newcomers(
        students,
        with_department_name(enrolments, read_departments(spark, data_dir), "left"),
    )


@freeing_scratch()
def student_matched_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed, mapping returning students to their existing IDs, and publish the result."""
    table = StagingWarehouse(spark, data_dir).versioned("students")
    delta = student_department_lookup(spark, data_dir).select(STUDENT_COLUMNS)
    return table.publish(merge_matched(table.read(), delta))


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_changes")
