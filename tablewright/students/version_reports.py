"""Reports across all versions of the students table, computed without materializing any version.

Version 0 is the base table, and each batch produces the next version. A row is valid from the
version that added it until the next version that updates the same student, so every report takes
one pass over the table and the change feed, regardless of the number of versions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    last,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tablewright.functions.nulls import all_not_null
from tablewright.operators.joins import lookup, skew_join
from tablewright.operators.stack import union_all
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.batches import batch_numbers
from tablewright.students.departments import with_department_name
from tablewright.students.records import KEY, STUDENT_COLUMNS


def diff_versions(
    students: DataFrame, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the rows whose occurrence count changed in each version after 0, with the net change."""
    row_ranges = _compute_row_version_ranges(
        students, changes, departments, batch_numbers(changes)
    )
    events = row_ranges.select(
        expr("stack(2, born, 1, died, -1)").alias("version_no", "step"),
        *STUDENT_COLUMNS,
    )
    return (
        events.where(col("version_no") > 0)
        .groupBy("version_no", *STUDENT_COLUMNS)
        .agg(F.sum("step").alias("row_change"))
        .where(col("row_change") != 0)
    )


def headcount_by_version(
    students: DataFrame, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count rows and students per version and department, including the version in which a department becomes empty."""
    batches = batch_numbers(changes)
    cohorts = (
        _compute_row_version_ranges(students, changes, departments, batches)
        .groupBy("department_name", "born", "died")
        .agg(count("*").alias("rows"), count_distinct(KEY).alias("students"))
    )
    # A student's active rows were all added in the same version, so summing cohorts does not double-count students.
    version_range = sequence("born", coalesce("died", lit(len(batches))))
    version = col("version_no")
    removed_flag = version.eqNullSafe(col("died")).cast("int")
    added_flag = (version == col("born")).cast("int")
    return (
        cohorts.withColumn("version_no", explode(version_range))
        .groupBy("version_no", "department_name")
        .agg(
            F.sum(col("rows") * (1 - removed_flag)).alias("row_count"),
            F.sum(col("students") * (1 - removed_flag)).alias("student_count"),
            when(
                version > 0, F.sum(col("students") * (added_flag - removed_flag))
            ).alias("student_change"),
        )
    )


def reconcile_deliveries(
    students: DataFrame, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count the rows received, rejected, added and replaced per batch, and the table's rows before and after it."""
    department_counts = departments.groupBy("id").count()
    change_keys = changes.select(KEY, "batch_no", "department")
    received_df = lookup(
        change_keys,
        "department",
        department_counts,
        "id",
        {"rows": "count"},
        how="left",
    )
    per_student = (
        union_all(
            [received_df, students.select(KEY, lit(1).alias("rows"))], by_name=True
        )
        .groupBy(KEY, "batch_no")
        .agg(
            count("*").alias("received"),
            count("rows").alias("accepted"),
            F.sum("rows").alias("rows"),
        )
    )
    # Base table rows have a null batch_no and sort first. Both windows hold only one row per batch.
    preceding_window = (
        Window.partitionBy(KEY)
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_upsert = col(KEY).isNotNull() & col("rows").isNotNull()
    per_batch = (
        per_student.withColumn(
            "replaced",
            when(is_upsert, last("rows", ignorenulls=True).over(preceding_window)),
        )
        .groupBy("batch_no")
        .agg(
            F.sum("received").alias("rows_received"),
            F.sum(col("received") - col("accepted")).alias("rows_rejected"),
            zeroifnull(F.sum("rows")).alias("rows_added"),
            count("replaced").alias("keys_updated"),
            count_if(is_upsert & col("replaced").isNull()).alias("keys_inserted"),
            zeroifnull(F.sum("replaced")).alias("rows_replaced"),
        )
    )
    net_change = col("rows_added") - col("rows_replaced")
    rows_after = F.sum(net_change).over(Window.orderBy("batch_no"))
    return per_batch.select(
        *per_batch.columns[:-1],
        (rows_after - net_change).alias("rows_before"),
        "rows_replaced",
        rows_after.alias("rows_after"),
    ).where(all_not_null("batch_no"))


def _compute_row_version_ranges(
    students: DataFrame, changes: DataFrame, departments: DataFrame, batches: list[int]
) -> DataFrame:
    """Return the rows of all versions with their validity range, from ``born`` (inclusive) to ``died`` (exclusive)."""
    versions = create_local_dataframe(
        students.sparkSession, enumerate(batches, start=1), "born int, batch_no int"
    )
    accepted_df = with_department_name(
        changes.select(KEY, "name", "department", "batch_no"), departments
    )
    added_df = accepted_df.join(broadcast(versions), "batch_no").select(
        *STUDENT_COLUMNS, "born"
    )
    update_versions = added_df.groupBy(KEY).agg(
        collect_set("born").alias("rewritten_in")
    )
    all_rows = students.select(*STUDENT_COLUMNS, lit(0).alias("born")).union(added_df)
    end_version = array_min(
        F.filter("rewritten_in", lambda version: version > col("born"))
    )
    return skew_join(all_rows, update_versions, on=KEY, how="left", unique=True).select(
        *all_rows.columns, end_version.alias("died")
    )
