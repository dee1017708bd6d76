"""Tests for the student jobs' operational guarantees: idempotency, crash recovery and out-of-order data handling."""

from dataclasses import replace
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col

from tablewright.plans import student_feed_sql, student_versions_sql
from tablewright.plans.staging import read_feed
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.dataset import SCHEMAS
from tablewright.sources.sql_files import SqlFile
from tablewright.sources.xml_files import XmlFolder
from tablewright.sources.xml_layouts import load_by_column_lists
from tablewright.students.checked_load import CheckedLoad
from tablewright.students.deliveries import (
    publish_deliveries,
    retain_versions,
    roll_back_delivery,
)
from tablewright.students.export import export_roster
from tablewright.students.feed_checks import find_rejected_records
from tablewright.students.history import (
    StudentHistory,
    edits_from_feed,
    edits_from_table,
)
from tablewright.students.loads import StudentLoader
from tablewright.students.merges import merge_latest
from tablewright.warehouse.versions import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    rows_of,
    stop_at_call,
    student_xml,
    write_files,
)


@pytest.fixture
def loader(warehouse, tmp_path):
    files = {
        "columns.txt": "st_id,department,name",
        "departments/list.csv": "id,name\n1,Maths\n2,Art\n",
        "roster/all.xml": student_xml(a=1, b=1, c=1),
        "inbox/batch_no=2/d.xml": student_xml(a=2, b=2, c=99),
        "inbox/batch_no=10/d.xml": student_xml(a=1, d=2),
    }
    write_files(tmp_path, files)
    return StudentLoader(
        warehouse, f"{tmp_path}/columns.txt", f"{tmp_path}/departments"
    )


@pytest.fixture
def xml(spark, tmp_path):
    return lambda name: XmlFolder(spark, str(tmp_path / name))


def test_initial_load_rerun_restores_roster_and_preserves_later_versions(loader, xml):
    roster = [("a", "A", "Maths"), ("b", "B", "Maths"), ("c", "C", "Maths")]
    merged = [("a", "A", "Art"), ("b", "B", "Art"), ("c", "C", "Maths")]
    assert_rows(loader.initial_load(xml("roster")), roster)
    assert_rows(loader.incremental_load(xml("inbox/batch_no=2")), merged)
    assert_rows(loader.initial_load(xml("roster")), roster)
    table = loader.open_table()
    assert_rows(table.read(table.version(1)), merged)


def test_column_count_mismatch_fails_before_table_is_created(
    spark, loader, xml, tmp_path
):
    write_files(tmp_path, {"short.txt": "st_id,name"})
    with pytest.raises(ValueError, match="one name for each"):
        replace(loader, column_list_path=f"{tmp_path}/short.txt").initial_load(
            xml("roster")
        )
    assert not spark.catalog.tableExists(loader.warehouse.table_name("students"))


@pytest.mark.parametrize("path", ["column_list_path", "department_folder"])
def test_missing_path_raises_file_not_found(loader, xml, tmp_path, path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        replace(loader, **{path: f"{tmp_path}/mistyped"}).initial_load(xml("roster"))


@pytest.mark.parametrize(
    ("step", "call"),
    [("switch", 1), ("_record", 2), ("_note_switch", 2), ("switch", 3)],
)
def test_rebuild_recovers_from_crash_at_any_step(loader, xml, step, call):
    folders = xml("roster"), xml("inbox")
    with stop_at_call(VersionedTable, step, call):
        loader.rebuild(*folders)
    expected = [
        ("a", "A", "Maths", 10),
        ("b", "B", "Art", 2),
        ("c", "C", "Maths", None),
        ("d", "D", "Art", 10),
    ]
    assert_rows(loader.rebuild(*folders), expected)
    assert [version.batch for version in loader.open_table().versions] == [
        "roster",
        2,
        10,
    ]


def test_rebuild_rejects_out_of_order_batch(loader, xml, tmp_path):
    loader.rebuild(xml("roster"), xml("inbox"))
    write_files(tmp_path, {"inbox/batch_no=5/d.xml": student_xml(a=2)})
    with pytest.raises(ValueError, match="batch 5"):
        loader.rebuild(xml("roster"), xml("inbox"))


def test_rollback_recovers_from_crash_and_keeps_rolled_back_versions_readable(
    spark, warehouse, awkward_data
):
    students_df, changes_df, departments_df = read_feed(spark, awkward_data.path)
    table = VersionedTable(warehouse, "students")
    table.publish(students_df)
    publish_deliveries(table, changes_df, departments_df)
    pre_rollback_version = table.current
    with stop_at_call(VersionedTable, "write", 2):
        roll_back_delivery(table, 3, changes_df, departments_df)
    result_df = roll_back_delivery(
        VersionedTable(warehouse, "students"), 3, changes_df, departments_df
    )
    assert_matches_sql(
        result_df, awkward_data, student_versions_sql.STUDENT_VERSION_ROLLBACK
    )
    assert not table.read(pre_rollback_version).where("batch_no = 3").isEmpty()


def test_rolled_back_batches_are_not_reapplied(spark, warehouse):
    schema = "st_id string, name string, department bigint, batch_no int"
    changes_df = create_local_dataframe(
        spark,
        [(f"s{batch_no}", None, 1, batch_no) for batch_no in (1, 2, 3, 4)],
        schema,
    )
    departments_df = create_local_dataframe(
        spark, [(1, "Maths")], "id int, name string"
    )
    VersionedTable(warehouse, "students").publish(
        create_local_dataframe(spark, [], SCHEMAS["students"])
    )
    publish_deliveries(
        VersionedTable(warehouse, "students"),
        changes_df.where("batch_no < 4"),
        departments_df,
    )
    for batch_no in (3, 2):
        roll_back_delivery(
            VersionedTable(warehouse, "students"),
            batch_no,
            changes_df.where("batch_no < 4"),
            departments_df,
        )
    table = VersionedTable(warehouse, "students")
    assert_rows(
        publish_deliveries(table, changes_df, departments_df).select("batch_no"),
        [(1,), (4,)],
    )
    pending_removal_df = (
        retain_versions(table, keep=1).select("left_to_remove").dropna()
    )
    assert_rows(
        pending_removal_df, [(version.path,) for version in table.versions[:-1]]
    )


@pytest.mark.parametrize(
    "stop", [(CheckedLoad, "_decide", 3), (VersionedTable, "switch", 1)]
)
def test_checked_load_recovers_from_crash_and_never_publishes_quarantined_batch(
    loader, xml, stop
):
    department_check_sql = "SELECT 'art', '', 1, 'Maths', department_name, now() FROM students WHERE st_id = 'b'"
    checks = SqlFile("checks.sql", (department_check_sql,))
    roster = rows_of(loader.initial_load(xml("roster")))
    with stop_at_call(*stop):
        CheckedLoad(loader, checks).run(xml("inbox"))
    assert_rows(loader.open_table().read(), roster)
    checked_load = CheckedLoad(loader, checks)
    assert_rows(
        checked_load.run(xml("inbox")),
        [(2, "art", 1, 0, 3, False, 3), (10, "art", 0, 0, 4, True, 4)],
    )
    assert_rows(loader.open_table().read(), [*roster, ("d", "D", "Art")])
    assert_rows(
        checked_load.candidate(2).where("department_name = 'Art'").select("st_id"),
        zip("ab"),
    )
    assert [version.batch for version in loader.open_table().versions] == [None, 2, 10]


def test_export_preserves_special_characters_and_quarantines_invalid_rows(
    spark, warehouse, tmp_path
):
    special_chars = " a\tb\r\nc\r\x85 <&amp;>\"'</student>]]> e\u0301\N{GRINNING FACE} "
    valid_rows = [
        (special_chars, special_chars, "Art"),
        ("", "", "art"),
        (None, None, None),
        *[("same", "Same", "Art")] * 90,
    ]
    invalid_rows = [("bell\x07", "B", "Art"), ("c", "\uffff", None)]
    VersionedTable(warehouse, "students").publish(
        create_local_dataframe(spark, valid_rows + invalid_rows, SCHEMAS["students"])
    )
    departments_df = create_local_dataframe(
        spark, [(7, "Art"), (2, "Art"), (3, None), (None, "art")], "id int, name string"
    )
    exported_df = export_roster(
        warehouse, "students", departments_df, str(tmp_path), "aside", file_bytes=2000
    )
    assert_rows(
        exported_df,
        [
            (st_id, name, 2 if department == "Art" else None)
            for st_id, name, department in valid_rows
        ],
    )
    assert_rows(spark.table(warehouse.table_name("aside")), invalid_rows)
    record_counts = [
        len(ElementTree.parse(file).getroot()) for file in tmp_path.rglob("*.xml")
    ]
    assert sum(record_counts) == len(valid_rows) and max(record_counts) < 50
    with pytest.raises(ValueError, match="not empty"):
        export_roster(warehouse, "students", departments_df, str(tmp_path), "again")


def test_same_named_files_keep_separate_layouts_and_unmatched_files_are_reported(
    spark, warehouse, tmp_path
):
    files = {
        "a/f.xml": '<r k="1"><z>2</z></r>',
        "b/f.xml": "<r><x.y>3</x.y><w>4</w><w>5</w></r>",
    }
    folder = XmlFolder(spark, write_files(tmp_path, {**files, "g.xml": "<r><v/></r>"}))
    flat_df = load_by_column_lists(
        folder, "r", [["first", "second"], ["not", "used"]], warehouse, "flat"
    )
    assert_rows(flat_df.select("first", "second"), [("1", "2"), ("4", "3"), ("5", "3")])
    assert_rows(
        spark.table(warehouse.table_name("flat_unfit_files")).drop("file_path"),
        [("g.xml", ["v"])],
    )


def test_rejected_records_keep_their_raw_text(spark):
    # Both records are intentionally invalid.
    records = [
        "<student>a & b</student>",
        "<student><department> 9 </department></student>",
    ]
    rejected_df = find_rejected_records(
        create_local_dataframe(spark, zip(records), "record string"),
        create_local_dataframe(spark, [], "id int"),
    )
    assert_rows(
        rejected_df.select("record", "reason"),
        zip(records, ["malformed", "unknown_department"]),
    )


def test_late_arriving_change_is_effective_from_its_event_time(spark, warehouse):
    history = StudentHistory(warehouse)
    schema = f"{SCHEMAS['students']}, changed_at timestamp, change_id bigint"
    for changes in (
        [("a", "A", "Art", day(1), 1), ("a", "A", "Art", day(5), 2)],
        [("a", "A", "Law", day(3), 3)],
    ):
        history.merge(create_local_dataframe(spark, changes, schema))
    snapshots = [
        rows_of(history.as_of(day(day_no)).select("state_no", "department_name"))
        for day_no in (0, 1, 3, 4, 5)
    ]
    assert snapshots == [[], [(1, "Art")], [(2, "Law")], [(2, "Law")], [(3, "Art")]]


def test_scd2_history_handles_out_of_order_and_overlapping_batches(
    spark, warehouse, awkward_data
):
    students_df, changes_df, departments_df = read_feed(spark, awkward_data.path)
    history = StudentHistory(warehouse)
    history.merge(edits_from_table(students_df))
    history.merge(edits_from_feed(changes_df.where("batch_no >= 3"), departments_df))
    merged_df = history.merge(
        edits_from_feed(changes_df.where("batch_no <= 3"), departments_df)
    )
    assert_matches_sql(merged_df, awkward_data, student_feed_sql.STUDENT_HISTORY_SCD2)


def test_merge_latest_is_idempotent_and_independent_of_batching(spark, awkward_data):
    students_df, changes_df, departments_df = read_feed(spark, awkward_data.path)
    is_new = col("batch_no") > 3
    for batch_filter in (is_new, ~is_new, is_new):
        students_df = merge_latest(
            students_df, changes_df.where(batch_filter), departments_df
        )
    assert_matches_sql(
        students_df, awkward_data, student_feed_sql.STUDENT_LATEST_UPSERT
    )
