"""A stream that crashes between writing and checkpointing a micro-batch produces the same table after a restart."""

import gzip
import itertools
import os
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.customers.segments import get_segment_labels
from tablewright.customers.sources import CustomerSources
from tablewright.operators import joins
from tablewright.plans import streams_sql
from tablewright.plans.staging import StagingWarehouse
from tablewright.runtime.files import Folder
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.dataset import SCHEMAS
from tablewright.sources.inbox import stream_deliveries
from tablewright.streaming.control import finish
from tablewright.streaming.customers import start_resolution_stream
from tablewright.streaming.students import (
    count_department_activity,
    ingest_deliveries,
    upsert_deliveries,
)
from tablewright.streaming.suite import keep_status_board
from tablewright.suite.status import update_case_status, compute_case_status
from tablewright.warehouse.appends import AppendLog
from tablewright.warehouse.logs import TimeLog
from tablewright.warehouse.versions import VersionedTable
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    day,
    student_xml,
    write_files,
)


@pytest.fixture
def stage(spark, awkward_data):
    return StagingWarehouse(spark, awkward_data.path, streaming=True)


def create_out_of_order_stream(stage, table):
    """Stream the table's rows out of order in three micro-batches."""
    inbox = stage.warehouse.path("inbox")
    stage.read(table).repartition(3).write.parquet(inbox)
    return (
        stage.spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", 1)
        .parquet(inbox)
    )


def crash_and_restart(start_query, target, method_name):
    original_method = getattr(target, method_name)
    call_counter = itertools.count(1)

    def crash_after_second_call(*args, **kwargs):
        return_value = original_method(*args, **kwargs)
        if next(call_counter) == 2:
            raise SimulatedCrash("stopped by the test")
        return return_value

    with mock.patch.object(target, method_name, crash_after_second_call), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        finish(start_query())
    query = start_query()
    finish(query)
    return query


def result(spark, stage):
    return spark.table(stage.warehouse.table_name("result"))


def test_department_activity_recovers_from_crash(spark, stage, awkward_data):
    changes_df = create_out_of_order_stream(stage, "student_changes")
    crash_and_restart(
        lambda: count_department_activity(changes_df, stage.warehouse, "result"),
        VersionedTable,
        "publish",
    )
    assert_matches_sql(
        result(spark, stage), awkward_data, streams_sql.STREAM_DEPARTMENT_ACTIVITY
    )


def test_case_status_recovers_from_crash(spark, stage, awkward_data):
    results_df = create_out_of_order_stream(stage, "suite_history")
    crash_and_restart(
        lambda: keep_status_board(results_df, stage.warehouse, "result"),
        VersionedTable,
        "publish",
    )
    assert_matches_sql(
        result(spark, stage), awkward_data, streams_sql.STREAM_SUITE_CASE_STATUS
    )


def test_case_status_update_reads_history_only_for_late_data(spark, tmp_path):
    schema = "test_case_id string, run_time timestamp, failed boolean"

    def create_runs(*rows):
        return create_local_dataframe(
            spark,
            [(case_id, day(day_no), failed) for case_id, day_no, failed in rows],
            schema,
        )

    prior_runs = [("late", 1, False), ("late", 2, False)]
    late_runs = [("late", 2, True)]
    status_df = compute_case_status(
        create_runs(
            ("on", 1, False),
            ("on", 2, True),
            ("on", 3, True),
            ("idle", 1, True),
            *prior_runs,
        )
    )
    log = TimeLog(spark, str(tmp_path), schema, "test_case_id", "run_time")
    log.append(create_runs(*prior_runs, *late_runs))
    updated_df = update_case_status(
        status_df, create_runs(("on", 4, True), ("new", 4, False), *late_runs), log
    )
    expected = [
        ("on", day(4), True, day(1), 3),
        ("idle", day(1), True, None, 1),
        ("new", day(4), False, day(4), 0),
        ("late", day(2), True, day(1), 1),
    ]
    assert_rows(updated_df, expected)


def test_customer_resolution_recovers_from_crash(spark, stage, awkward_data):
    profiles_df = create_out_of_order_stream(stage, "business_profiles")
    sources = CustomerSources(
        profiles_df, stage.read("legal_entities"), stage.read("named_accounts")
    )
    labels = get_segment_labels(stage.read("hierarchy_details"))
    crash_and_restart(
        lambda: start_resolution_stream(sources, labels, stage.warehouse, "result"),
        AppendLog,
        "append",
    )
    assert_matches_sql(
        result(spark, stage), awkward_data, streams_sql.STREAM_CUSTOMER_RESOLUTION
    )


def test_static_sources_are_sampled_for_hot_keys_once_per_query_start(stage):
    stage.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    static_dfs = stage.read("legal_entities"), stage.read("named_accounts")
    sources = CustomerSources(
        create_out_of_order_stream(stage, "business_profiles"), *static_dfs
    )
    with mock.patch.object(
        joins, "_most_frequent", wraps=joins._most_frequent
    ) as sampling_spy:
        finish(
            start_resolution_stream(
                sources,
                get_segment_labels(stage.read("hierarchy_details")),
                stage.warehouse,
                "result",
            )
        )
    sampled_files = [call.args[0].inputFiles() for call in sampling_spy.call_args_list]
    assert [sampled_files.count(df.inputFiles()) for df in static_dfs] == [1, 1]


def test_student_upsert_recovers_from_crash(spark, stage, tmp_path):
    record_without_id = "<student><department>1</department></student>"
    files = {
        "batch_no=2/first": student_xml(a=2),
        "batch_no=1/late": student_xml(a=1, b=1) + record_without_id,
    }
    inbox = write_files(tmp_path, files)
    os.utime(tmp_path / "batch_no=2/first", (0, day(0).timestamp()))
    departments_df = create_local_dataframe(
        stage.spark, [(1, "Maths"), (2, "Art")], "id int, name string"
    )
    VersionedTable(stage.warehouse, "result").publish(
        create_local_dataframe(spark, [("c", "C", "Law")], SCHEMAS["students"])
    )
    deliveries = stream_deliveries(stage.spark, inbox, files_per_instalment=1)
    start_query = partial(
        upsert_deliveries, deliveries, departments_df, stage.warehouse, "result", keep=1
    )
    query = crash_and_restart(start_query, VersionedTable, "publish")
    batches = [
        version.batch for version in VersionedTable(stage.warehouse, "result").versions
    ]
    assert batches == [None, f"{query.id}-0", f"{query.id}-1"]
    expected = [
        ("a", "A", "Art", 2),
        ("b", "B", "Maths", 1),
        (None, None, "Maths", 1),
        ("c", "C", "Law", None),
    ]
    assert_rows(result(spark, stage), expected)


def test_ingests_each_file_once_regardless_of_modification_time(spark, stage, tmp_path):
    departments_df = create_local_dataframe(
        stage.spark, [(1, "Maths")], "id int, name string"
    )
    arrival_times = {"new one.xml": day(40), "old.xml": day(0)}
    for name, arrived_at in arrival_times.items():
        inbox = write_files(tmp_path, {f"batch_no=1/{name}": student_xml(a=1)})
        os.utime(tmp_path / "batch_no=1" / name, (0, arrived_at.timestamp()))
        finish(
            ingest_deliveries(
                stream_deliveries(stage.spark, inbox),
                departments_df,
                stage.warehouse,
                "result",
            )
        )
    assert_rows(
        result(spark, stage),
        [(name, 1, time, "a", "A", "Maths") for name, time in arrival_times.items()],
    )


def test_upsert_reads_large_and_compressed_files_and_expires_old_versions(
    spark, stage, tmp_path
):
    stage.spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    stage.spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    student_ids = [f"s{number}" for number in range(40)]
    inbox = write_files(
        tmp_path,
        {"batch_no=1/deep/[large].xml": student_xml(**dict.fromkeys(student_ids, 1))},
    )
    (tmp_path / "batch_no=1/packed.xml.gz").write_bytes(
        gzip.compress(student_xml(packed=1).encode())
    )
    departments_df = create_local_dataframe(
        stage.spark, [(1, "Maths")], "id int, name string"
    )
    VersionedTable(stage.warehouse, "result").publish(
        create_local_dataframe(spark, [], SCHEMAS["students"])
    )
    deliveries = stream_deliveries(stage.spark, inbox, files_per_instalment=1)
    finish(
        upsert_deliveries(deliveries, departments_df, stage.warehouse, "result", keep=1)
    )
    assert_rows(result(spark, stage).select("st_id"), zip(["packed", *student_ids]))
    table = VersionedTable(stage.warehouse, "result")
    assert list(map(table.is_readable, table.versions[1:])) == [False, True]


def test_ingest_discovers_files_added_after_query_start(spark, stage, tmp_path):
    departments_df = create_local_dataframe(
        stage.spark, [(1, "Maths")], "id int, name string"
    )
    inbox = write_files(tmp_path, {"batch_no=1/.draft": student_xml(a=1)})
    query = ingest_deliveries(
        stream_deliveries(spark, inbox),
        departments_df,
        stage.warehouse,
        "result",
        "1 second",
    )
    try:
        (tmp_path / "batch_no=1/.draft").rename(tmp_path / "batch_no=1/late.xml")
        arrival_batch_id = query.lastProgress.batchId if query.lastProgress else 0
        # One micro-batch may be in progress; the next discovers the file, the third ingests it, the fourth must skip it.
        while not (
            query.lastProgress and query.lastProgress.batchId >= arrival_batch_id + 4
        ):
            assert not query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_rows(result(spark, stage).select("file_name", "st_id"), [("late.xml", "a")])


def test_rejects_checkpoint_without_file_registry(spark, stage, tmp_path):
    departments_df = create_local_dataframe(
        stage.spark, [(1, "Maths")], "id int, name string"
    )
    Folder(spark, stage.warehouse.path("_progress/result/offsets")).create()
    with pytest.raises(ValueError, match="no register"):
        ingest_deliveries(
            stream_deliveries(spark, str(tmp_path)),
            departments_df,
            stage.warehouse,
            "result",
        )
