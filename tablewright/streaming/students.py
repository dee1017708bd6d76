"""Streams that maintain the student tables. They use no watermarks, because late data must always be processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.functions.dates import utc_date
from tablewright.functions.nulls import all_not_null
from tablewright.operators.merge import upsert_by_rank
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.sources.dataset import SCHEMAS
from tablewright.sources.inbox import ORIGIN_SCHEMA, Inbox
from tablewright.streaming.arrivals import start_inbox_stream
from tablewright.streaming.control import (
    RETAINED_VERSIONS,
    micro_batch_id,
    create_checkpointed_writer,
)
from tablewright.streaming.copies import deduplicate_stream
from tablewright.students.records import KEY, ROW_TAG, build_student_rows
from tablewright.warehouse.appends import AppendLog
from tablewright.warehouse.catalog import Warehouse
from tablewright.warehouse.versions import VersionedTable


def ingest_deliveries(
    files: Inbox,
    departments: DataFrame,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each file's rows from ``stream_deliveries`` exactly once, with file name, batch number and arrival time."""
    schema = StructType.fromDDL(f"{ORIGIN_SCHEMA}, {SCHEMAS['students']}")
    append_log = AppendLog(warehouse.spark, warehouse.ensure_table(table, schema))
    origin_columns = schema.names[:3]

    @freeing_scratch()
    def append_batch(manifest_path: str, batch_id: str) -> None:
        if not append_log.resume(batch_id):
            append_log.append(
                batch_id,
                build_student_rows(
                    files.records(manifest_path, ROW_TAG),
                    departments,
                    keep=origin_columns,
                ),
            )

    return start_inbox_stream(files, append_batch, warehouse, table, interval)


def upsert_deliveries(
    files: Inbox,
    departments: DataFrame,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
    keep: int = RETAINED_VERSIONS,
) -> StreamingQuery:
    """Upsert each micro-batch of files from ``stream_deliveries`` into a new version of the students table.

    Only rows with each student's highest ``batch_no`` are kept, so a late file adds to its own batch
    but never overwrites a newer one. Of the versions written by this run, the latest ``keep`` are retained.
    """
    students_table = VersionedTable(warehouse, table)

    @freeing_scratch()
    def upsert_batch(manifest_path: str, batch_id: str) -> None:
        if not students_table.has_applied(batch_id):
            updates_df = build_student_rows(
                files.records(manifest_path, ROW_TAG), departments, keep=["batch_no"]
            )
            students_table.publish(
                upsert_by_rank(
                    students_table.read(), materialize(updates_df), KEY, "batch_no"
                ),
                batch_id,
            )
            students_table.expire(keep)

    return start_inbox_stream(files, upsert_batch, warehouse, table, interval)


def count_department_activity(
    changes: DataFrame, warehouse: Warehouse, table: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of change counts per UTC date and department, counting duplicate changes once."""
    activity_table = VersionedTable(warehouse, table)

    def update_counts(batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = micro_batch_id(batch_df, epoch_id)
        if activity_table.has_applied(batch_id):
            # A replayed micro-batch must still be evaluated so that the streaming state is committed.
            batch_df.write.format("noop").mode("append").save()
            return
        combined_df = (
            batch_df.unionByName(activity_table.read())
            if activity_table.current
            else batch_df
        )
        totals_df = combined_df.groupBy("change_date", "department").agg(
            F.sum("change_count").alias("change_count"),
            F.max("last_changed_at").alias("last_changed_at"),
            F.max("last_batch_no").alias("last_batch_no"),
        )
        activity_table.publish(totals_df, batch_id)
        activity_table.expire(RETAINED_VERSIONS)

    valid_df = changes.select(
        "change_id", "changed_at", "department", "batch_no"
    ).where(all_not_null("changed_at"))
    increments_df = deduplicate_stream(valid_df).select(
        utc_date(col("changed_at")).alias("change_date"),
        "department",
        lit(1).alias("change_count"),
        col("changed_at").alias("last_changed_at"),
        col("batch_no").alias("last_batch_no"),
    )
    return (
        create_checkpointed_writer(increments_df, warehouse, table, interval)
        .outputMode("update")
        .foreachBatch(update_counts)
        .start()
    )
