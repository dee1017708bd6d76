"""Helpers for building test inputs and comparing results."""

import itertools
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.sources.dataset import SCHEMAS, table_path, table_schema


class Dataset:
    """A dataset directory that can be queried without Spark."""

    def __init__(self, path):
        self.path = str(path)
        self._database = duckdb.connect()
        for table in SCHEMAS:
            self._database.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(self.path, table)}'"
            )

    def sql(self, query):
        return self._database.sql(query).to_arrow_table()

    def select(self, query):
        return arrow_to_tuples(self.sql(query))

    def rows(self, table):
        return arrow_to_tuples(pq.read_table(table_path(self.path, table)))


def write_dataset(directory, tables):
    """Write lists of tuples as a Parquet dataset. Omitted tables are written empty."""
    for table in SCHEMAS:
        schema = to_arrow_schema(table_schema(table))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(directory), table)
        )
    return Dataset(directory)


def write_files(directory, files):
    """Write files from a mapping of relative path to text, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for relative_path, text in files.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_bytes(text.encode())
    return str(directory)


def student_xml(**departments):
    """Build XML with one student per ``st_id=department_code`` pair, using the uppercased ID as the name."""
    records = (
        f'<student id="{st_id}"><name>{st_id.upper()}</name><department>{code}</department></student>'
        for st_id, code in departments.items()
    )
    return f"<students>{''.join(records)}</students>"


def day(number, **timedelta_kwargs):
    """Return midnight UTC on 2025-03-01, offset by ``number`` days and any other ``timedelta`` units."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=number, **timedelta_kwargs)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_call(owner, method, number):
    """Inject a crash just before the ``number``-th call to a method and assert that the block fails with it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == number:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of hashable tuples."""
    return [
        _to_hashable(row)
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def rows_of(frame):
    return arrow_to_tuples(frame.toArrow())


def get_disk_bytes_written(spark):
    """Return the total shuffle, spill and output bytes written so far in a local session."""
    return sum_task_metrics(
        spark, "shuffleBytesWritten", "diskBytesSpilled", "bytesWritten"
    )


def sum_task_metrics(spark, *metric_names):
    """Sum the given Spark task metrics over all tasks run so far in a local session."""
    registry = (
        spark._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    return sum(registry.counter(name).getCount() for name in metric_names)


def get_final_plan(frame):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_rows(frame, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, comparing floats with a tolerance."""
    actual, expected = rows_of(frame), [_to_hashable(row) for row in expected]
    if not any(isinstance(value, float) for row in expected for value in row):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (unexpected.most_common(5), missing.most_common(5)) == ([], [])
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_key),
        sorted(expected, key=_non_float_key),
        strict=True,
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def assert_matches_sql(frame, dataset, query):
    expected = dataset.sql(query)
    assert frame.columns == expected.column_names
    assert_rows(frame, arrow_to_tuples(expected))


def _non_float_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value
