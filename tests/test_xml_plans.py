"""Tests that compare the XML plans with a pure Python reference implementation on the same files."""

import itertools
import re
from collections import Counter, defaultdict

import pytest

from tablewright.plans import streams, student_loads
from tests import brute_force
from tests.support import assert_rows, rows_of


def expected_roster_rows(data):
    return brute_force.build_student_rows(
        [text for _, text in data.rows("student_exports")],
        brute_force.departments(data),
    )


def test_initial_load(spark, data):
    assert_rows(
        student_loads.student_initial_load(spark, data.path), expected_roster_rows(data)
    )


def test_incremental_load(spark, data):
    delta = brute_force.build_student_rows(
        [file[-1] for file in data.rows("student_deltas")],
        brute_force.departments(data),
    )
    expected = brute_force.upsert(data.rows("students"), delta)
    assert_rows(student_loads.student_incremental_load(spark, data.path), expected)


def test_rebuild_with_restart(spark, data):
    expected = brute_force.apply_batches(
        expected_roster_rows(data),
        data.rows("student_deltas"),
        brute_force.departments(data),
    )
    assert_rows(student_loads.student_rebuild_with_restart(spark, data.path), expected)


def test_streaming_upsert_matches_sequential_batch_upserts(spark, data):
    students = data.rows("students")
    deltas = data.rows("student_deltas")
    expected = brute_force.apply_batches(
        students, deltas, brute_force.departments(data)
    )
    assert_rows(streams.stream_student_upsert(spark, data.path), expected)


def test_streaming_ingest(spark, data):
    departments = brute_force.departments(data)
    expected = [
        (*file_metadata, *row)
        for *file_metadata, text in data.rows("student_deltas")
        for row in brute_force.build_student_rows([text], departments)
    ]
    assert_rows(streams.stream_student_xml_ingest(spark, data.path), expected)


def test_scan(spark, data):
    expected = []
    for file_name, text in data.rows("student_exports"):
        for record_no, record in enumerate(brute_force.records(text), start=1):
            if record is None:
                expected.append((file_name, record_no, None, None, None, True))
                continue
            for code in map(
                brute_force.integer, brute_force.extract_departments(record) or [""]
            ):
                expected.append(
                    (
                        file_name,
                        record_no,
                        record.get("id"),
                        brute_force.extract_name(record),
                        code,
                        False,
                    )
                )
    assert_rows(student_loads.student_xml_scan(spark, data.path), expected)


@pytest.mark.parametrize(
    ("data", "decisions"),
    [("sample", {True, False}), ("awkward", {False})],
    indirect=["data"],
)
def test_checked_load(spark, data, decisions):
    def count_failures(rows):
        id_counts = Counter(row[0] for row in rows)
        duplicates = sum(
            count > 1 for st_id, count in id_counts.items() if st_id is not None
        )
        return {"STU-01": int(None in id_counts), "STU-03": int(not rows)} | (
            {"STU-02": duplicates} if duplicates else {}
        )

    table = data.rows("students")
    deltas = data.rows("student_deltas")
    departments = brute_force.departments(data)
    baseline, expected = count_failures(table), []
    for batch_no in sorted({file[1] for file in deltas}):
        delta = brute_force.build_student_rows(
            [text for _, batch, _, text in deltas if batch == batch_no], departments
        )
        failures = count_failures(candidate := brute_force.upsert(table, delta))
        passed = all(
            count <= 2 * baseline.get(case, 0) for case, count in failures.items()
        )
        table = candidate if passed else table
        stats = len(candidate), passed, len(table)
        expected += [
            (batch_no, case, failures.get(case, 0), baseline.get(case, 0), *stats)
            for case in failures | baseline
        ]
    assert {row[5] for row in expected} == decisions
    assert_rows(student_loads.student_checked_load(spark, data.path), expected)


def test_column_list_load(spark, data):
    column_lists = "st_id,department,name", *student_loads.WIDER_COLUMN_LISTS
    columns_by_count = {text.count(",") + 1: text.split(",") for text in column_lists}
    scalar_columns = "st_id", "study_mode", "average_mark", "credit_points", "name"
    expected = []
    for file_name, _, _, text in data.rows("student_deltas"):
        fields = sorted(
            {
                name
                for record in brute_force.parse_valid_records(text)
                for name, _ in brute_force.extract_fields(record)
            }
        )
        for record_no, record in enumerate(brute_force.records(text), start=1):
            if record is None or len(fields) not in columns_by_count:
                continue
            values = defaultdict(list)
            for field, value in brute_force.extract_raw_fields(record):
                values[columns_by_count[len(fields)][fields.index(field)]].append(value)
            scalar_values = (values[name] or [None] for name in scalar_columns)
            rows = itertools.product(
                *scalar_values, list(enumerate(values["department"])) or [(None, None)]
            )
            expected += [
                (file_name, record_no, *row, *department) for *row, department in rows
            ]
    assert_rows(student_loads.xml_column_list_load(spark, data.path), expected)


def test_export(spark, data):
    sorted_departments = sorted(brute_force.departments(data).items(), reverse=True)
    codes_by_name = {
        name: code
        for code, names in sorted_departments
        for name in names
        if name is not None
    }
    expected = [
        (st_id, name, codes_by_name.get(department))
        for st_id, name, department in data.rows("students")
    ]
    assert_rows(student_loads.student_xml_export(spark, data.path), expected)


def test_schema_inference(spark, data):
    def infer_type(values):
        if values and all(brute_force.integer(value) is not None for value in values):
            return "bigint"
        is_number = re.compile(
            r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII
        ).fullmatch
        return "double" if values and all(map(is_number, values)) else "string"

    expected = []
    for feed, table in [("export", "student_exports"), ("delta", "student_deltas")]:
        records = [
            brute_force.extract_fields(r)
            for file in data.rows(table)
            for r in brute_force.parse_valid_records(file[-1])
        ]
        for position, field in enumerate(
            sorted({name for record in records for name, _ in record}), start=1
        ):
            counts = [sum(name == field for name, _ in record) for record in records]
            values = [
                value
                for record in records
                for name, value in record
                if name == field and value
            ]
            expected.append(
                (
                    feed,
                    field,
                    position,
                    infer_type(values),
                    max(counts) > 1,
                    sum(map(bool, counts)),
                )
            )
    assert_rows(student_loads.student_xml_schema_inference(spark, data.path), expected)


def test_drift_check(spark, data):
    expected = []
    for file_name, batch_no, _, text in data.rows("student_deltas"):
        valid_records = brute_force.parse_valid_records(text)
        fields = sorted(
            {
                name
                for record in valid_records
                for name, _ in brute_force.extract_fields(record)
            }
        )
        statuses = {
            "empty": not valid_records,
            "count_mismatch": len(fields) != 3,
            "ok": fields == ["_id", "department", "name"],
        }
        status = next(
            (status for status, applies in statuses.items() if applies), "shifted"
        )
        malformed_count = len(list(brute_force.records(text))) - len(valid_records)
        expected.append(
            (
                file_name,
                batch_no,
                len(valid_records),
                malformed_count,
                ",".join(fields),
                status,
            )
        )
    assert_rows(student_loads.student_xml_drift_check(spark, data.path), expected)


def test_quarantine(spark, data):
    departments = brute_force.departments(data)
    expected = []
    for file_name, batch_no, _, text in data.rows("student_deltas"):
        for record_no, record in enumerate(brute_force.records(text), start=1):
            record_key = (file_name, batch_no, record_no)
            if record is None:
                expected.append((*record_key, None, None, "malformed"))
                continue
            raw_codes = brute_force.extract_departments(record)
            if not raw_codes:
                expected.append((*record_key, record.get("id"), None, "no_department"))
            for raw_code in raw_codes:
                if (code := brute_force.integer(raw_code)) not in departments:
                    reason = "bad_department" if code is None else "unknown_department"
                    expected.append((*record_key, record.get("id"), raw_code, reason))
    assert_rows(student_loads.student_delta_quarantine(spark, data.path), expected)


def test_export_reconciliation(spark, data):
    rows_by_student = defaultdict(lambda: ([], []))
    for source_index, rows in enumerate(
        [expected_roster_rows(data), data.rows("students")]
    ):
        for st_id, name, department in rows:
            rows_by_student[st_id][source_index].append((name, department))
    expected = []
    for st_id, (exported, stored) in rows_by_student.items():
        if st_id is None or set(exported) == set(stored):
            continue
        if exported and stored:
            mismatch_flags = [
                {row[i] for row in exported} != {row[i] for row in stored}
                for i in (0, 1)
            ]
            expected.append(
                (st_id, "differs", len(exported), len(stored), *mismatch_flags)
            )
        else:
            status = "only_export" if exported else "only_table"
            expected.append((st_id, status, len(exported), len(stored), None, None))
    assert_rows(student_loads.student_export_reconciliation(spark, data.path), expected)


def test_inferred_flat_load_preserves_all_records_in_scalar_columns(spark, data):
    flat_df = student_loads.xml_inferred_flat_load(spark, data.path)
    assert not [
        dtype for _, dtype in flat_df.dtypes if dtype.startswith(("array", "struct"))
    ]
    expected = [
        (file_name, record_no, record is None)
        for file_name, _, _, text in data.rows("student_deltas")
        for record_no, record in enumerate(brute_force.records(text), start=1)
    ]
    lineage_df = flat_df.selectExpr(
        "source_file_name", "source_record_no", "source_malformed_text IS NOT NULL"
    )
    assert_rows(lineage_df.distinct(), expected)


def test_inferred_flat_load_explodes_repeated_elements(spark, sample_data):
    flat_df = student_loads.xml_inferred_flat_load(spark, sample_data.path)
    records = [
        r
        for file in sample_data.rows("student_deltas")
        for r in brute_force.parse_valid_records(file[-1])
    ]
    expected = Counter(
        position
        for r in records
        for position in range(len(brute_force.extract_departments(r)))
    )
    assert (
        Counter(
            position
            for (position,) in rows_of(flat_df.select("department_pos").dropna())
        )
        == expected
    )
