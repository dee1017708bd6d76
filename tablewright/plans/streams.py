"""Plans that replay a table as a stream.

The input is split into two batches at the midpoint of its time range. The streaming query
stops after the first batch and restarts from its checkpoint for the second.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tablewright.customers.segments import get_segment_labels
from tablewright.customers.sources import CustomerSources
from tablewright.plans.staging import StagingWarehouse, read_departments
from tablewright.runtime.sizes import shuffle_partitions, estimate_task_count
from tablewright.sources.dataset import read_table
from tablewright.sources.inbox import replay_deliveries, stream_deliveries
from tablewright.streaming.control import finish
from tablewright.streaming.customers import start_resolution_stream
from tablewright.streaming.students import (
    count_department_activity,
    ingest_deliveries,
    upsert_deliveries,
)
from tablewright.streaming.suite import keep_status_board

StartStream = Callable[[DataFrame], StreamingQuery]


def stream_student_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records from XML delta files as they arrive."""
    stage = StagingWarehouse(spark, data_dir, streaming=True)
    table = "delivered_students"
    departments = read_departments(stage.spark, data_dir)
    _replay_files(
        spark,
        stage,
        lambda files: ingest_deliveries(files, departments, stage.warehouse, table),
    )
    return spark.table(stage.warehouse.table_name(table))


def stream_student_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from XML delta files into the students table as they arrive."""
    stage = StagingWarehouse(spark, data_dir, streaming=True)
    table_name = stage.register("students")
    departments = read_departments(stage.spark, data_dir)
    _replay_files(
        spark,
        stage,
        lambda files: upsert_deliveries(
            files, departments, stage.warehouse, "students"
        ),
    )
    students = spark.table(table_name)
    return (
        students
        if "batch_no" in students.columns
        else students.withColumn("batch_no", lit(None).cast("int"))
    )


def stream_department_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per day and department from the change stream."""
    stage = StagingWarehouse(spark, data_dir, streaming=True)
    table = "department_activity"
    changes = stage.read("student_changes").select(
        "change_id", "changed_at", "department", "batch_no"
    )
    # AQE does not coalesce state store partitions, so set the partition count from the input size up front.
    stage.spark.conf.set(
        "spark.sql.shuffle.partitions",
        estimate_task_count(changes, shuffle_partitions(spark)),
    )
    start_query = partial(
        count_department_activity, warehouse=stage.warehouse, table=table
    )
    _replay_rows(stage, changes, col("batch_no"), start_query)
    return spark.table(stage.warehouse.table_name(table))


def stream_customer_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve streaming profiles against the static entity and account tables."""
    stage = StagingWarehouse(spark, data_dir, streaming=True)
    table = "customer_hierarchy"
    static_sources = stage.read("legal_entities"), stage.read("named_accounts")
    labels = get_segment_labels(stage.read("hierarchy_details"))

    def start_query(profiles: DataFrame) -> StreamingQuery:
        return start_resolution_stream(
            CustomerSources(profiles, *static_sources), labels, stage.warehouse, table
        )

    _replay_rows(
        stage, stage.read("business_profiles"), unix_seconds("loaded_at"), start_query
    )
    return spark.table(stage.warehouse.table_name(table))


def stream_suite_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a test case status table from the stream of archived results."""
    stage = StagingWarehouse(spark, data_dir, streaming=True)
    table = "case_status"
    start_query = partial(keep_status_board, warehouse=stage.warehouse, table=table)
    _replay_rows(
        stage, stage.read("suite_history"), unix_seconds("run_time"), start_query
    )
    return spark.table(stage.warehouse.table_name(table))


def _replay_files(
    spark: SparkSession, stage: StagingWarehouse, start: StartStream
) -> None:
    # Write and read the files in the caller's session; the streaming session would have to start new Python workers.
    deltas = read_table(spark, stage.data_dir, "student_deltas")
    arrival_col = unix_seconds("arrived_at")
    landing_dir = stage.warehouse.path("inbox")
    for batch in _split_by_arrival(deltas, arrival_col):
        replay_deliveries(batch, landing_dir)
        finish(start(stream_deliveries(spark, landing_dir)))


def _replay_rows(
    stage: StagingWarehouse, rows: DataFrame, arrival_col: Column, start: StartStream
) -> None:
    landing_dir = stage.warehouse.path("inbox")
    for batch in _split_by_arrival(rows, arrival_col):
        batch.write.mode("append").parquet(landing_dir)
        finish(start(stage.spark.readStream.schema(batch.schema).parquet(landing_dir)))


def _split_by_arrival(rows: DataFrame, arrival_col: Column) -> list[DataFrame]:
    """Split rows into two batches at the midpoint of the ``arrival_col`` range, with nulls in the second batch."""
    midpoint = rows.agg(F.min(arrival_col) / 2 + F.max(arrival_col) / 2).first()[0]
    is_first_batch = coalesce(arrival_col <= lit(midpoint), lit(False))
    return [rows.where(is_first_batch), rows.where(~is_first_batch)]
