"""Publish one version of the students table per batch, roll back batches, and expire old versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.operators.merge import upsert
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.batches import batch_numbers
from tablewright.students.departments import with_department_name
from tablewright.students.records import KEY, STUDENT_COLUMNS
from tablewright.warehouse.versions import VersionedTable


def get_latest_batch(table: VersionedTable) -> int | None:
    """Return the highest batch number in the current version's lineage, or None if there is none."""
    return max(
        (
            version.batch
            for version in table.lineage()
            if isinstance(version.batch, int)
        ),
        default=None,
    )


def merge_delivery(
    students: DataFrame, deliveries: DataFrame, batch_no: int
) -> DataFrame:
    """Upsert one batch into ``students``, tagging its rows with the batch number."""
    delivery = deliveries.where(col("batch_no") == batch_no)
    return upsert(
        students,
        delivery.select(*STUDENT_COLUMNS, lit(batch_no).alias("batch_no")),
        KEY,
    )


@freeing_scratch()
def publish_deliveries(
    table: VersionedTable, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Publish a version for each change feed batch newer than the table's latest, skipping rolled-back batches."""
    table.leave_withdrawn()
    latest_batch = get_latest_batch(table)
    eligible = changes.where(~col("batch_no").isin(table.withdrawn_batches()))
    pending = (
        eligible
        if latest_batch is None
        else eligible.where(col("batch_no") > latest_batch)
    )
    enriched = with_department_name(
        pending.select(KEY, "name", "department", "batch_no"), departments
    )
    enriched = materialize(enriched, partition_by=["batch_no"])
    for batch_no in batch_numbers(pending):
        table.publish(merge_delivery(table.read(), enriched, batch_no), batch_no)
    return table.read()


def roll_back_delivery(
    table: VersionedTable, batch_no: int, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Roll back to the version before a batch and replay the later batches.

    Rolled-back versions remain readable, but later runs never reapply the batch. An interrupted
    rollback is completed by rerunning it or by calling ``publish_deliveries``.
    """
    table.withdraw(batch_no)
    return publish_deliveries(table, changes, departments)


def retain_versions(table: VersionedTable, keep: int) -> DataFrame:
    """Expire all but the latest ``keep`` versions, and return one row for every version ever published.

    An expired folder written by another run is not deleted; its path is reported in ``left_to_remove``.
    """
    counts = table.counts(KEY)
    left_to_remove = {
        version.number: version.path
        for version in table.expire(keep)
        if table.is_readable(version)
    }
    return create_local_dataframe(
        table.spark,
        [
            (
                version.number,
                version.batch if isinstance(version.batch, int) else None,
                count.rows,
                count.keys,
                version == table.current,
                table.is_readable(version),
                left_to_remove.get(version.number),
            )
            for version, count in zip(table.versions, counts, strict=True)
        ],
        "version_no int, batch_no int, row_count bigint, student_count bigint, is_current boolean, is_kept boolean, "
        "left_to_remove string",
    )
