"""Tests for running, validating and archiving SQL checks."""

import duckdb
import pytest
from tablewright.runtime.files import Folder
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.dataset import SCHEMAS
from tablewright.sources.sql_files import SqlFile, split_statements
from tablewright.suite import compaction
from tablewright.suite.compaction import by_day, compact_history
from tablewright.suite.named import run_named_files, create_values_df
from tablewright.suite.statements import QuerySession, StatementError
from tablewright.suite.tables import SuiteTables
from tablewright.suite.validation import validate_files
from tests.support import assert_rows, day, rows_of, stop_at_call

FAILING_COUNT_SQL = "(SELECT cast('n' || max(id) AS int) FROM range(1))"


def build_check_sql(case_id, count="1", run_time="current_timestamp()"):
    return (
        f"SELECT '{case_id}' AS TEST_CASE_ID, 's' AS TEST_SCENARIO, {count} AS RECORDS_COUNT, "
        f"'x' AS EXPECTED_RESULT, 'x' AS TEST_RESULT, {run_time} AS RUN_TIME"
    )


def insert_cases(tables, *case_ids):
    rows = [
        (case_id, None, None, None, None, day(1) if case_id else None)
        for case_id in case_ids
    ]
    create_local_dataframe(
        tables.warehouse.spark, rows, SCHEMAS["suite_results"]
    ).write.insertInto(tables.current)


def assert_cases(tables, current, history):
    for table_name, case_ids in [(tables.current, current), (tables.history, history)]:
        assert_rows(
            tables.warehouse.spark.table(table_name).select("test_case_id"),
            zip(case_ids),
        )


def get_statements_by_file(data, *folders):
    return {
        path: split_statements(text)
        for path, folder, text in data.rows("job_files")
        if folder in folders
    }


@pytest.fixture
def tables(warehouse):
    tables = SuiteTables(warehouse)
    tables.set_up()
    return tables


def test_validation_reports_errors_without_executing_statements(spark, tables):
    insert_cases(tables, "kept")
    statements = (
        f"DROP TABLE {tables.current}",
        f"WITH c AS ({build_check_sql('new')}) INSERT INTO {tables.current} SELECT * FROM c",
        f"EXECUTE IMMEDIATE 'DROP TABLE {tables.current}'",
        "SELECT missing",
        build_check_sql("late fault", FAILING_COUNT_SQL),
    )
    report = validate_files(
        spark, [SqlFile("f.sql", statements)], QuerySession(spark)
    ).collect()
    assert [row.status for row in report] == ["not_query"] * 3 + ["invalid", "ok"]
    assert "`missing`" in report[3].error
    assert_cases(tables, current=["kept"], history=[])


def test_named_results_are_accessible_by_name_and_index(spark):
    files = [
        SqlFile(
            "n/odd.sql",
            (
                "SELECT value, -value AS value FROM numbers",
                "SELECT map(1, 2) AS m, null AS nothing",
            ),
        ),
        SqlFile("n/odd.old.sql", ("SELECT count(*) FROM numbers",)),
    ]
    results = run_named_files(
        spark, files, QuerySession(spark, {"numbers": create_values_df(spark, [9, 10])})
    )
    assert_rows(results["odd"][0], [(9, -9), (10, -10)])
    assert_rows(results["odd"][2], rows_of(results["n/odd.old.sql"][0]))
    assert_rows(
        results.summary().select("max_value"), zip(["10", "-9", "{1 -> 2}", None, "2"])
    )
    assert not spark.catalog.tableExists("numbers")
    with pytest.raises(StatementError, match="n/odd.sql, statement 1"):
        run_named_files(spark, files, QuerySession(spark))


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_interrupted_archive_does_not_duplicate_or_lose_rows(tables, moves_done):
    insert_cases(tables, "a", "a", None)
    with stop_at_call(Folder, "move", moves_done + 1):
        tables.archive_and_reset()
    insert_cases(tables, "a", "came meanwhile")
    tables.archive_and_reset()
    assert_cases(tables, current=[], history=["a", "a", None, "a", "came meanwhile"])


def test_identical_rows_from_separate_runs_are_both_archived(tables):
    for _ in range(2):
        insert_cases(tables, "a")
        tables.archive_and_reset()
    tables.set_up()
    assert_cases(tables, current=[], history="aa")


def test_compacted_history_supports_setup_archiving_and_recompaction(tables):
    insert_cases(tables, "a", "a")
    tables.archive()
    compact_history(tables.history_versions())
    tables.set_up()
    insert_cases(tables, "a", None)
    tables.archive_and_reset()
    compacted_df = compact_history(tables.history_versions())
    assert_rows(
        compacted_df.select("test_case_id", "run_date", "copies"),
        [("a", day(1).date(), 3), (None, None, 1)],
    )


def test_compaction_that_drops_duplicates_is_not_published(tables, monkeypatch):
    insert_cases(tables, "a", "a")
    tables.archive_and_reset()
    monkeypatch.setattr(compaction, "by_day", lambda df: by_day(df.distinct()))
    with pytest.raises(ValueError, match="1 rows instead of 2"):
        compact_history(tables.history_versions())
    assert_cases(tables, current=[], history="aa")
