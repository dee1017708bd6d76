"""Track student names and departments as a type 2 slowly changing dimension (SCD)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from tablewright.functions.nulls import all_not_null
from tablewright.functions.ordering import desc_sort_key, asc_sort_key
from tablewright.operators.joins import semi_join, skew_join
from tablewright.operators.merge import first_per_key
from tablewright.operators.ordered import Groups, Lead, Lag, RunningSum
from tablewright.runtime.scratch import (
    freeing_scratch,
    materialize,
    materialize_if_needed,
)
from tablewright.students.departments import with_department_name
from tablewright.students.records import KEY, STUDENT_COLUMNS
from tablewright.warehouse.catalog import Warehouse
from tablewright.warehouse.logs import TimeLog
from tablewright.warehouse.versions import VersionedTable

_EDIT_SCHEMA = "st_id string, name string, department_name string, changed_at timestamp, change_id bigint"


class StudentHistory:
    """An SCD type 2 history table that is updated incrementally from new batches.

    A separate log keeps every edit, including no-ops, because a late-arriving change can turn
    a no-op into the start of a new state. Duplicate log entries count once, so an interrupted
    merge is safe to rerun.
    """

    def __init__(self, warehouse: Warehouse, table: str = "student_history") -> None:
        self._table = VersionedTable(warehouse, table)
        self._log = TimeLog(
            warehouse.spark,
            warehouse.path(f"{table}_edits"),
            _EDIT_SCHEMA,
            KEY,
            "changed_at",
        )

    @freeing_scratch()
    def merge(self, edits: DataFrame) -> DataFrame:
        """Log edits from ``edits_from_table`` and ``edits_from_feed``, and update the affected students' history.

        States that start before a student's earliest new edit are preserved. The log is read only
        from that timestamp on, so an in-order batch reads no earlier edits.
        """
        logged_edits = self._log.append(edits)
        self._table.publish(
            self._merged(logged_edits)
            if self._table.current
            else build_validity_periods(logged_edits)
        )
        self._log.compact()
        return self._table.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return each student's state as of ``timestamp`` (inclusive), based on all changes merged so far."""
        has_started = col("valid_from").isNull() | (col("valid_from") <= lit(timestamp))
        return self._table.read().where(
            has_started
            & (col("valid_to").isNull() | (col("valid_to") > lit(timestamp)))
        )

    def _merged(self, edits: DataFrame) -> DataFrame:
        # Wrap the timestamp in a struct so that min() treats null as the earliest value.
        rebuild_from = materialize(
            edits.groupBy(KEY).agg(
                F.min(struct("changed_at"))["changed_at"].alias("since")
            )
        )
        states = self._table.read()
        affected = skew_join(states, rebuild_from, on=KEY, unique=True)
        preserved = affected.where(
            col("valid_from").isNull() | (col("valid_from") < col("since"))
        )
        preserved_edits = preserved.select(*STUDENT_COLUMNS, "valid_from", lit(None))
        rebuilt = build_validity_periods(
            materialize_if_needed(self._log.since(rebuild_from).union(preserved_edits))
        )
        return skew_join(
            states, rebuild_from, on=KEY, how="left_anti", unique=True
        ).union(rebuilt)


def edits_from_table(students: DataFrame) -> DataFrame:
    """Convert rows of the students table to edits with a null timestamp, which sort before all other edits."""
    null_columns = {
        "changed_at": lit(None).cast("timestamp"),
        "change_id": lit(None).cast("bigint"),
    }
    return (
        students.where(all_not_null(KEY))
        .select(STUDENT_COLUMNS)
        .withColumns(null_columns)
    )


def edits_from_feed(changes: DataFrame, departments: DataFrame) -> DataFrame:
    """Convert changes to edits, keeping only those with a student id, a timestamp and a known department."""
    valid_changes = changes.select(
        KEY, "name", "department", "changed_at", "change_id"
    ).where(all_not_null(KEY, "changed_at"))
    return with_department_name(valid_changes, departments).select(
        *STUDENT_COLUMNS, "changed_at", "change_id"
    )


def build_validity_periods(edits: DataFrame) -> DataFrame:
    """Build one row per student state, with contiguous, non-overlapping validity periods.

    Edits with the same timestamp are deduplicated by keeping the highest ``change_id``. An edit starts
    a new state only if it changes the name or the department.
    """
    deduplicated = first_per_key(
        edits,
        [KEY, "changed_at"],
        desc_sort_key(col("change_id")),
        asc_sort_key(col("name")),
        asc_sort_key(col("department_name")),
    ).select(KEY, "changed_at", struct("name", "department_name").alias("state"))
    states = (
        Groups.of(deduplicated, KEY, keys_like=edits)
        .scan(["changed_at"], before=Lag("state"))
        .where(~col("state").eqNullSafe(col("before")))
        .scan(["changed_at"], state_no=RunningSum(lit(1)), valid_to=Lead("changed_at"))
        .rows()
    )
    return states.select(
        KEY,
        col("state_no").cast("int"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def count_transfers(changes: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the transfer count, distinct student count and latest transfer time per pair of known departments."""
    valid_changes = changes.select(KEY, "changed_at", "change_id", "department").where(
        all_not_null(KEY, "changed_at")
    )
    matched = semi_join(
        valid_changes, departments.select(col("id").alias("department")), "department"
    ).distinct()
    order_columns = ["changed_at", "change_id"]
    transitions = (
        Groups.of(matched, KEY, keys_like=changes)
        .scan(order_columns, from_department=Lag("department"))
        .rows()
    )
    return (
        transitions.where(col("from_department") != col("department"))
        .groupBy("from_department", col("department").alias("to_department"))
        .agg(
            count("*").alias("transfer_count"),
            count_distinct(KEY).alias("student_count"),
            F.max("changed_at").alias("last_transfer_at"),
        )
    )
