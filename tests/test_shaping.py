"""Tests for flattening, renaming and unioning DataFrames."""

import pytest
from pyspark.sql.types import StructType

from tablewright.functions.names import sanitize_column_name
from tablewright.operators.nested import drop_arrays, flatten
from tablewright.operators.stack import (
    conform_by_name,
    conform_by_position,
    rename_by_position,
    union_all,
)
from tablewright.sources.dataset import read_table
from tablewright.students.courses import write_child_tables
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("select", "columns", "rows"),
    [
        (
            "array(5, null) AS a, 1 AS id",
            ["id", "a_pos", "a"],
            [(1, 0, 5), (1, 1, None)],
        ),
        (
            "1 AS id, cast(array() AS array<int>) AS a",
            ["id", "a_pos", "a"],
            [(1, None, None)],
        ),
        (
            "cast(null AS struct<x: int, y: array<int>>) AS s",
            ["s_x", "s_y_pos", "s_y"],
            [(None, None, None)],
        ),
        (
            "array(array(7), array()) AS a",
            ["a_pos", "a_pos_2", "a"],
            [(0, 0, 7), (1, None, None)],
        ),
        (
            "array(1, 2) AS a, array(3) AS b",
            ["a_pos", "a", "b_pos", "b"],
            [(0, 1, 0, 3), (1, 2, 0, 3)],
        ),
        ("named_struct('b', 1) AS a, 2 AS A_B", ["A_B", "a_b_2"], [(2, 1)]),
        (
            "named_struct('x-y', 1, '@x y%', 2, 'p.q', 3) AS `s.t`",
            ["s_t_xy", "s_t_xy_2", "s_t_p_q"],
            [(1, 2, 3)],
        ),
        (
            "1 AS `a-b.``c`, map('k', 2) AS m, struct() AS nothing",
            ["a-b.`c", "m"],
            [(1, [("k", 2)])],
        ),
    ],
)
def test_flatten(spark, select, columns, rows):
    flat_df = flatten(spark.sql(f"SELECT {select}"))
    assert flat_df.columns == columns
    assert_rows(flat_df, rows)


def test_drops_arrays_recursively_or_at_top_level_only(spark):
    nested_df = spark.sql(
        "SELECT array(1, 2) AS `a.b`, named_struct('x', 1, 'ys', array(2, 3)) AS s"
    )
    assert_rows(flatten(nested_df, explode_arrays=False), [(1,)])
    assert_rows(drop_arrays(drop_arrays(nested_df)), [((1, [2, 3]),)])


def test_sanitize_column_name():
    assert sanitize_column_name("courses.@credit-points %") == "courses_creditpoints"


def test_rename_by_position_requires_one_name_per_column(spark):
    with pytest.raises(ValueError, match="2 names"):
        rename_by_position(spark.range(1), ["a", "b"])


def test_conforms_to_schema_by_position_and_by_name(spark):
    df = spark.sql("SELECT '1' AS B, 2 AS a")
    schema = StructType.fromDDL("a string, b int")
    assert_rows(conform_by_position(df, schema), [("1", 2)])
    assert_rows(conform_by_name(df, schema), [("2", 1)])
    with pytest.raises(ValueError, match="do not match"):
        conform_by_name(df.toDF("a", "A"), schema)


def test_union_all_uses_column_names_of_empty_first_dataframe_and_keeps_duplicates(
    spark,
):
    dfs = [
        spark.sql(query)
        for query in (
            "SELECT 0 AS a WHERE false",
            "SELECT 1 AS b",
            "SELECT 1",
            "SELECT 2L",
        )
    ]
    union_df = union_all(dfs)
    assert union_df.dtypes == [("a", "bigint")]
    assert_rows(union_df, [(1,), (1,), (2,)])


def test_child_tables_have_one_row_per_array_element(spark, warehouse, awkward_data):
    tables = write_child_tables(
        warehouse, read_table(spark, awkward_data.path, "student_changes")
    )
    changes = set(awkward_data.rows("student_changes"))
    phones, marks, hours = [], [], []
    for change_id, *_, contact, courses, timetable in changes:
        phones += [
            (change_id, *phone) for phone in enumerate(contact and contact[2] or [])
        ]
        for position, course in enumerate(courses or []):
            marks += [
                (change_id, position, *mark)
                for mark in enumerate(course and course[4] or [])
            ]
        for position, start_hours in enumerate(timetable or []):
            hours += [
                (change_id, position, *hour) for hour in enumerate(start_hours or [])
            ]
    assert_rows(
        tables["changes"].select("change_id"), [change[:1] for change in changes]
    )
    assert_rows(tables["phones"], phones)
    assert_rows(tables["marks"], marks)
    assert_rows(tables["timetable"], hours)
