"""Plans that manage and report on the students table versions created by the feed's batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.plans.staging import StagingWarehouse, read_feed
from tablewright.students.deliveries import (
    publish_deliveries,
    retain_versions,
    roll_back_delivery,
)
from tablewright.students.version_reports import (
    diff_versions,
    headcount_by_version,
    reconcile_deliveries,
)
from tablewright.warehouse.catalog import Warehouse
from tablewright.warehouse.versions import VersionedTable


def student_version_rollback(
    spark: SparkSession, data_dir: str, withdrawn_batch: int = 3
) -> DataFrame:
    """Publish every batch, then roll back one and reapply the later batches."""
    _, changes_df, departments_df = read_feed(spark, data_dir)
    table = StagingWarehouse(spark, data_dir).versioned("students")
    publish_deliveries(table, changes_df, departments_df)
    df = roll_back_delivery(table, withdrawn_batch, changes_df, departments_df)
    return (
        df
        if "batch_no" in df.columns
        else df.withColumn("batch_no", lit(None).cast("int"))
    )


def student_version_retention(
    spark: SparkSession, data_dir: str, keep: int = 3
) -> DataFrame:
    """Publish the table and every batch, retain the latest ``keep`` versions, and list retained and expired ones."""
    students_df, changes_df, departments_df = read_feed(spark, data_dir)
    table = VersionedTable(Warehouse.scratch(spark), "students")
    table.publish(students_df)
    publish_deliveries(table, changes_df, departments_df)
    return retain_versions(table, keep).drop("left_to_remove")


def student_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between consecutive versions."""
    return diff_versions(*read_feed(spark, data_dir))


def department_headcount_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's headcount per version."""
    return headcount_by_version(*read_feed(spark, data_dir))


def student_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the received, rejected, added and replaced row counts of each batch."""
    return reconcile_deliveries(*read_feed(spark, data_dir))
