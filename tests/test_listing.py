"""Distributed file listing and reading match Spark's built-in file discovery. All student data is synthetic."""

import random
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tablewright.plans import streams, student_loads
from tablewright.sources import listing
from tablewright.sources.xml_files import XmlFolder
from tablewright.sources.xml_layouts import load_by_column_lists
from tablewright.sources.xml_records import read_listed_records, read_records
from tests.support import (
    assert_rows,
    day,
    rows_of,
    student_xml,
    sum_task_metrics,
    write_dataset,
    write_files,
)

NUM_FILES = 600


@pytest.fixture(scope="module")
def small_files(spark, sample_data, tmp_path_factory):
    files = [
        (f"{number}.xml", student_xml(**{f"st{number}": 1}))
        for number in range(NUM_FILES)
    ]
    tables = {
        "student_exports": files,
        "student_deltas": [(name, 1, day(2), text) for name, text in files],
        "department_lines": [(1, "1,Physics")],
        "job_files": sample_data.rows("job_files"),
    }
    return write_dataset(tmp_path_factory.mktemp("small_files"), tables)


@pytest.mark.parametrize("in_tasks", [True, False])
def test_listed_files_and_metadata_match_builtin_reader(spark, tmp_path, in_tasks):
    visible_paths = [
        "top",
        "a/b/c/d/deep",
        "_k=1/partitioned",
        "a/ü [1] 100%+#?",
        "a/line\nbreak",
    ]
    hidden_paths = [
        ".draft",
        "_note",
        "a/_folder/file",
        "a/b/c/.folder/file",
        "a/half._COPYING_",
    ]
    folder = write_files(
        tmp_path, {"empty": "", **dict.fromkeys(visible_paths + hidden_paths, "<r/>")}
    )
    metadata = {
        name: col("_metadata")[name]
        for name in ("file_path", "file_size", "file_modification_time")
    }
    expected = rows_of(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
            *metadata.values()
        )
    )
    assert len(expected) == len(visible_paths)
    with mock.patch.object(listing, "_opens_in_task", return_value=in_tasks):
        assert_rows(
            read_records(spark, folder, "r", details=metadata).select(*metadata),
            expected,
        )
        listing_df = listing.list_files(spark, folder).drop("content")
        assert_rows(
            read_listed_records(listing_df, folder, "r", metadata).select(*metadata),
            expected,
        )


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_student_upsert,
        streams.stream_student_xml_ingest,
        student_loads.student_rebuild_with_restart,
        student_loads.xml_column_list_load,
        student_loads.student_checked_load,
        student_loads.student_incremental_load,
    ],
)
def test_driver_does_not_collect_every_file_status(spark, small_files, plan):
    files_discovered = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    count_before = files_discovered.getCount()
    assert plan(spark, small_files.path).count() > 0
    assert files_discovered.getCount() - count_before < NUM_FILES / 4


def test_driver_does_not_collect_every_file_layout(spark, warehouse, tmp_path):
    def measure_result_bytes(num_files):
        rng = random.Random(num_files)
        names = [rng.randbytes(100).hex() for _ in range(num_files)]
        files = {
            **dict.fromkeys(names, "<r><a>1</a></r>"),
            "wide": "<r><a>2</a></r><r><b>3</b></r>",
            "unfit": "<r/>",
        }
        folder = XmlFolder(spark, write_files(tmp_path / str(num_files), files))
        bytes_before = sum_task_metrics(spark, "resultSize")
        flat_df = load_by_column_lists(
            folder, "r", [["x"], ["y", "x"]], warehouse, f"flat_{num_files}"
        )
        result_bytes = sum_task_metrics(spark, "resultSize") - bytes_before
        expected = [
            *((name, "1", None) for name in names),
            ("wide", None, "2"),
            ("wide", "3", None),
        ]
        assert_rows(flat_df.select("file_name", "x", "y"), expected)
        return result_bytes

    assert (measure_result_bytes(3010) - measure_result_bytes(10)) / 3000 < 100
