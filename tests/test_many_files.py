"""Plans that read an XML folder load every file, even when the files span multiple micro-batches."""

from datetime import UTC, datetime

import pytest

from tablewright.plans import streams, student_loads
from tests.support import assert_rows, write_dataset

# Synthetic students, one per file. The first file name exceeds the file system's length limit.
FILE_NAMES = ["名簿" * 60 + ".xml", *(f"{number}.xml" for number in range(10_050))]
STUDENTS = [(f"st{number}", f"Name {number}") for number in range(len(FILE_NAMES))]


@pytest.fixture(scope="module")
def many_files(spark, sample_data, tmp_path_factory):
    template = '<students><student id="{}"><name>{}</name><department>1</department></student></students>'
    files = [
        (name, template.format(*student))
        for name, student in zip(FILE_NAMES, STUDENTS, strict=True)
    ]
    tables = {
        "student_exports": files,
        "student_deltas": [
            (name, 1, datetime(2025, 3, 3, tzinfo=UTC), text) for name, text in files
        ],
        "department_lines": [(1, "1,Physics")],
        "job_files": sample_data.rows("job_files"),
    }
    return write_dataset(tmp_path_factory.mktemp("many_files"), tables)


@pytest.mark.parametrize(
    "plan",
    [
        student_loads.student_initial_load,
        student_loads.student_incremental_load,
        student_loads.student_rebuild_with_restart,
        student_loads.student_xml_scan,
        streams.stream_student_xml_ingest,
        streams.stream_student_upsert,
    ],
)
def test_loads_every_file_exactly_once(spark, many_files, plan):
    assert_rows(plan(spark, many_files.path).select("st_id", "name"), STUDENTS)
