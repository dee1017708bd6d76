"""Tests for table versioning, exactly-once appends and scratch storage, including crash recovery."""

import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tablewright.runtime.files import Folder, OwnFolder
from tablewright.runtime.scratch import (
    freeing_scratch,
    leaving_only_result,
    materialize,
    scratch_folder,
)
from tablewright.runtime.session import create_local_dataframe
from tablewright.warehouse.appends import AppendLog
from tablewright.warehouse.catalog import Warehouse, drop_table, save_new_table
from tablewright.warehouse.journal import Journal
from tablewright.warehouse.logs import TimeLog
from tablewright.warehouse.versions import VersionCounts, VersionedTable
from tests.support import SimulatedCrash, assert_rows, day, get_final_plan, stop_at_call


def ids(count):
    return [(i,) for i in range(count)]


def test_new_version_is_visible_only_after_switch(spark, warehouse):
    table = VersionedTable(warehouse, "t")
    table.publish(spark.range(1))
    staged_version = table.write(spark.range(2), batch=7)
    assert_rows(table.read(), ids(1))
    assert VersionedTable(warehouse, "t").unpublished(7) == staged_version
    table.switch(staged_version)
    assert_rows(table.read(), ids(2))
    assert_rows(table.read(table.version(0)), ids(1))
    assert table.has_applied(7) and table.unpublished(7) is None


def test_failed_write_or_check_leaves_table_unchanged(spark, warehouse):
    def fail_check(_):
        raise SimulatedCrash

    table = VersionedTable(warehouse, "t")
    table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(spark.range(9).where(assert_true(col("id") < 8).isNull()))
    with pytest.raises(SimulatedCrash):
        table.publish(spark.range(9), check=fail_check)
    assert len(VersionedTable(warehouse, "t").versions) == 1
    assert_rows(table.read(), ids(1))


def test_writing_version_with_different_partitioning_does_not_affect_readers(
    spark, warehouse
):
    table_name = warehouse.ensure_table("t", spark.range(1).schema)
    spark.range(2).write.insertInto(table_name)
    table = VersionedTable(warehouse, "t")
    partitioned_version = table.write(
        spark.range(3).withColumn("part", lit(1)), partition_by=["part"]
    )
    spark.catalog.refreshTable(table_name)
    assert_rows(table.read(), ids(2))
    table.switch(partitioned_version)
    assert_rows(table.read().drop("part"), ids(3))
    assert_rows(table.read(table.version(0)), ids(2))


def test_scratch_cleanup_removes_job_files_and_preserves_caller_files(spark):
    caller_df = materialize(spark.range(1))
    with freeing_scratch():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not Folder(spark, file).exists()
    assert_rows(caller_df, ids(1))


def test_job_removes_intermediate_files_and_preserves_result(spark):
    intermediate_files = []

    @leaving_only_result
    def run_job():
        intermediate_df = materialize(spark.range(2, numPartitions=1))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert_rows(run_job(), ids(2))
    assert not Folder(spark, *intermediate_files).exists()


def test_time_log_compacts_segments_and_prunes_by_start_time(spark, tmp_path):
    schema = "key string, at timestamp"
    log = TimeLog(spark, str(tmp_path), schema, "key", "at")
    for offset in range(9):
        log.append(
            create_local_dataframe(
                spark,
                [("a", day(offset)), ("b", day(offset) if offset else None)],
                schema,
            )
        )
        log.compact()
    assert len(list(tmp_path.glob("segment_*"))) == 2

    def read_since(*start_times):
        reopened = TimeLog(spark, str(tmp_path), schema, "key", "at")
        return reopened.since(
            create_local_dataframe(spark, start_times, "key string, since timestamp")
        )

    assert_rows(
        read_since(("a", day(7)), ("b", None)).groupBy("key").count(),
        [("a", 2), ("b", 9)],
    )
    assert len(read_since(("a", day(8))).inputFiles()) == 1
    assert_rows(read_since(), [])


def test_each_version_preserves_its_schema(spark, warehouse):
    table = VersionedTable(warehouse, "t")
    table.publish(spark.range(1))
    assert_rows(
        table.publish(spark.range(1).withColumn("added one", lit("x"))), [(0, "x")]
    )
    table.switch(table.version(0))
    assert_rows(table.read(), [(0, None)])
    assert [table.read(version).columns for version in table.versions] == [
        ["id"],
        ["id", "added one"],
    ]
    with pytest.raises(ValueError, match="id is bigint"):
        table.write(spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize("managed", [False, True])
def test_version_switch_is_atomic_for_readers(spark, warehouse, monkeypatch, managed):
    table_name = warehouse.table_name("t")
    row_counts = []
    original_sql = spark.sql
    if managed:
        save_new_table(spark.range(2), table_name)
    else:
        VersionedTable(warehouse, "t").publish(spark.range(2))
    table = VersionedTable(warehouse, "t")
    new_version = table.write(
        spark.range(4).selectExpr("id", "id % 2 AS part", "'x' AS more"),
        partition_by=["part"],
    )

    def run_sql_and_record_count(statement):
        result = original_sql(statement)
        row_counts.append(len(spark.newSession().table(table_name).collect()))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    table.switch(new_version)
    assert "PartitionFilters: [isnotnull(part" in get_final_plan(
        table.read().where("part = 1")
    )
    table.switch(table.version(0))
    assert [count for count, _ in itertools.groupby(row_counts)] == [2, 4, 2]


def test_table_missing_from_catalog_is_restored_at_last_active_version(
    spark, warehouse, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% odd"), warehouse.database)
    table = VersionedTable(warehouse, "t")
    table.publish(spark.range(1))
    table.publish(spark.range(2), batch=1)
    table.switch(table.version(0))
    assert VersionedTable(warehouse, "t").versions == table.versions
    drop_table(spark, table.name)
    reopened = VersionedTable(warehouse, "t")
    assert_rows(reopened.read(), ids(1))
    assert not reopened.has_applied(1) and reopened.unpublished(1) is None


def test_expiry_retains_current_version_and_counts(spark, warehouse):
    table = VersionedTable(warehouse, "t")
    for count in range(4):
        table.publish(spark.range(count))
    table.switch(table.version(1))
    counts = table.counts("id")
    for _ in range(2):
        assert [version.number for version in table.expire(keep=1)] == [0, 2]
        assert [table.is_readable(version) for version in table.versions] == [
            False,
            True,
            False,
            True,
        ]
    assert (
        table.counts("id")
        == counts
        == [VersionCounts(count, count) for count in range(4)]
    )
    with pytest.raises(ValueError, match="has been removed"):
        table.switch(table.version(2))


def test_expiry_reports_but_does_not_delete_unowned_directories(
    spark, warehouse, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "theirs"))
    warehouse.ensure_table("t", spark.range(1).schema, str(tmp_path / "theirs"))
    VersionedTable(warehouse, "t").publish(spark.range(2))
    table = VersionedTable(warehouse, "t")
    table.publish(spark.range(3))
    assert table.expire(keep=1) == table.versions[:2]
    assert all(map(table.is_readable, table.versions))
    assert_rows(table.read(table.version(0)), ids(1))


@pytest.mark.parametrize(
    ("step", "visible"),
    [((Folder, "move", 1), 0), ((Folder, "move", 2), 0), ((OwnFolder, "remove", 1), 6)],
)
def test_interrupted_append_is_atomic_and_retry_is_idempotent(
    spark, warehouse, step, visible
):
    df = spark.range(6, numPartitions=3)
    table_name = warehouse.ensure_table("t", df.schema)
    with stop_at_call(*step):
        AppendLog(spark, table_name).append("token", df)
    assert_rows(spark.newSession().table(table_name), ids(visible))
    for _ in range(2):
        AppendLog(spark, table_name).append("token", df)
    assert_rows(spark.table(table_name), ids(6))


def test_rejects_schema_mismatch_and_non_parquet_tables(spark, warehouse):
    with pytest.raises(ValueError, match="do not match"):
        AppendLog(spark, warehouse.ensure_table("t", spark.range(1).schema)).append(
            "token", spark.range(1).toDF("no")
        )
    spark.sql(f"CREATE TABLE {warehouse.table_name('text')} (id bigint) USING csv")
    with pytest.raises(ValueError, match="not a Parquet table"):
        AppendLog(spark, warehouse.table_name("text"))
    with pytest.raises(ValueError, match="not a Parquet table"):
        VersionedTable(warehouse, "text")


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    journal.put("a", {"value": "é"})
    with pytest.raises(FileExistsError):
        journal.put("a", {})
    assert (journal.keys(), journal.get("a"), journal.get("b")) == (
        ["a"],
        {"value": "é"},
        None,
    )


def test_rejects_invalid_table_names_and_dropping_managed_tables(spark, warehouse):
    name = warehouse.table_name("t")
    save_new_table(spark.range(1), name)
    for bad_name, error in [
        ("", "needs a name"),
        (warehouse.table_name(""), "needs a name"),
        (name, "already exists"),
    ]:
        with pytest.raises(ValueError, match=error):
            save_new_table(spark.range(2), bad_name)
    with pytest.raises(ValueError, match="managed"):
        drop_table(spark, name)
    assert_rows(spark.table(name), ids(1))


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
