"""Tests for the CLI. Each command uses a fresh database to simulate a new process without a metastore."""

import uuid

import pytest

from tablewright.cli import main
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.dataset import SCHEMAS, table_path
from tablewright.students.history import StudentHistory, edits_from_table
from tablewright.warehouse.catalog import Warehouse
from tests.support import student_xml, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, status=0):
        argv = [
            *command.split(),
            "--warehouse",
            f"{tmp_path}/warehouse",
            "--database",
            f"db_{uuid.uuid4().hex}",
        ]
        assert main(argv, spark) == status
        output_rows = [
            line.split("|")[1:-1]
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return sorted(tuple(cell.strip() for cell in row) for row in output_rows[1:])

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_student_commands(run, tmp_path):
    files = {
        "columns.txt": "st_id,department,name",
        "departments/list.csv": "1,Maths\n2,Art",
        "checks.sql": "SELECT 'rows', '', 1, '2', string(count(*)), now() FROM students",
        "roster/all.xml": student_xml(a=1, b=1),
        "inbox/batch_no=1/d.xml": student_xml(b=2),
    }
    write_files(tmp_path, files)
    departments_arg = f"--departments {tmp_path}/departments"
    common_args = f"--columns {tmp_path}/columns.txt {departments_arg}"
    initial_rows = [("a", "A", "Maths"), ("b", "B", "Maths")]
    merged_rows = [("a", "A", "Maths"), ("b", "B", "Art")]
    rows_with_batch_no = [("a", "A", "Maths", "NULL"), ("b", "B", "Art", "1")]
    assert run(f"initial-load --roster {tmp_path}/roster {common_args}") == initial_rows
    assert (
        run(f"incremental-load --delta {tmp_path}/inbox {common_args}") == merged_rows
    )
    assert run("show students") == merged_rows
    assert run("switch-version students 0") == initial_rows
    assert run("show students --version 1") == merged_rows
    assert run("switch-version students 7", status=1) == []
    assert (
        run(f"stream-students --merge --inbox {tmp_path}/inbox {departments_arg}")
        == rows_with_batch_no
    )
    assert (
        run(
            f"rebuild --students again --roster {tmp_path}/roster --inbox {tmp_path}/inbox {common_args}"
        )
        == rows_with_batch_no
    )
    flat_load_args = f"--xml {tmp_path}/roster --row-tag student --target flat"
    assert (
        len(run(f"flat-load {flat_load_args} --column-list {tmp_path}/columns.txt"))
        == 2
    )
    assert (
        len(
            run(
                f"column-list-load {flat_load_args}_too --column-lists {tmp_path}/columns.txt"
            )
        )
        == 2
    )
    expected_decision = ("1", "rows", "0", "0", "2", "true", "2")
    assert run(
        f"checked-load --inbox {tmp_path}/inbox --checks {tmp_path}/checks.sql {common_args}"
    ) == [expected_decision]
    assert run(f"export --xml {tmp_path}/out --quarantine aside {departments_arg}") == [
        ("a", "A", "1"),
        ("b", "B", "2"),
    ]


def test_state_as_of_queries_stored_history(spark, run, tmp_path, warehouse):
    history = StudentHistory(
        Warehouse(spark, f"{tmp_path}/warehouse", warehouse.database)
    )
    history.merge(
        edits_from_table(
            create_local_dataframe(spark, [("a", "A", "Art")], SCHEMAS["students"])
        )
    )
    assert run("state-as-of --time 2025-03-24") == [
        ("a", "1", "A", "Art", "NULL", "NULL", "true")
    ]


def test_suite_commands(run, tmp_path):
    column_names = "test_case_id, test_scenario, records_count, expected_result, test_result, run_time"
    check_sql = f"VALUES ('T', 's', 1, 'x', 'x', now()) AS t({column_names})"
    write_files(
        tmp_path,
        {"sql/a.sql": check_sql, "faulty/b.sql": "SELEC 1", "named/n.sql": "TABLE v"},
    )
    assert len(run("suite-setup")) == 12
    assert run(f"suite-validate --sql {tmp_path}/sql")[0][:3] == (
        "sql/a.sql",
        "1",
        "ok",
    )
    assert run(f"suite-run --sql {tmp_path}/sql")[0][:2] == ("sql/a.sql", "T")
    appended_rows = run(f"suite-append --sql {tmp_path}/sql --run-id 1")
    assert run("show regression_suite") == appended_rows != []
    assert run("suite-archive") == [("current", "0"), ("history", "1")]
    assert run(f"suite-validate --sql {tmp_path}/faulty", status=1)[0][:3] == (
        "faulty/b.sql",
        "1",
        "invalid",
    )
    assert (
        len(
            run(
                f"suite-append --sql {tmp_path}/sql {tmp_path}/faulty --run-id 2",
                status=1,
            )
        )
        == 1
    )
    assert run(f"named-results --sql {tmp_path}/named --values v=4,5,6")[0][-3:] == (
        "3",
        "3",
        "6",
    )


def test_resolve_customers_and_plan_commands(spark, run, tmp_path, sample_data):
    table_names = (
        "business_profiles",
        "legal_entities",
        "named_accounts",
        "hierarchy_details",
    )
    table_args = " ".join(
        f"--table {name}={table_path(sample_data.path, name)}" for name in table_names
    )
    assert len(run(f"resolve-customers --target resolved --rows 3 {table_args}")) == 3
    run(f"resolve-customers --target named_accounts {table_args}", status=1)
    run(
        f"plan segment_label_pairs --data-dir {sample_data.path} --output {tmp_path}/pairs"
    )
    assert spark.read.parquet(f"{tmp_path}/pairs").columns == [
        "segment_code",
        "marketing_primary_segment",
    ]
