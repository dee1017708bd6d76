"""Export the students table as XML roster files that round-trip through the loader."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tablewright.functions.xml import escape_xml, is_valid_xml_text
from tablewright.operators.joins import skew_join
from tablewright.runtime.files import Folder
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.sources.landing import FILES_PER_SUBFOLDER, write_files
from tablewright.sources.xml_files import XmlFolder
from tablewright.students.records import KEY, ROW_TAG, STUDENT_COLUMNS, scan_students
from tablewright.warehouse.catalog import Warehouse, save_new_table

_XML_HEADER = '<?xml version="1.0" encoding="UTF-8"?>\n<students>\n'
_XML_FOOTER = "\n</students>\n"


def export_roster(
    warehouse: Warehouse,
    table: str,
    departments: DataFrame,
    folder: str,
    quarantine_table: str,
    file_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Write one XML record per row to an empty folder, and return the records as the loader parses them.

    Each department name maps to its lowest id. Null values and departments without an id are omitted
    from the record. Rows with invalid XML characters are saved to a new ``quarantine_table``.
    Raises ``ValueError`` if the exported and quarantined row counts do not add up to the table's row count.
    """
    spark = warehouse.spark
    target = Folder(warehouse.spark, folder)
    if target.entries():
        raise ValueError(f"{target.path} is not empty")
    students = spark.table(warehouse.table_name(table))
    is_valid = is_valid_xml_text(col(KEY)) & is_valid_xml_text(col("name"))
    quarantined = save_new_table(
        students.where(~is_valid), warehouse.table_name(quarantine_table)
    )
    _write_documents(
        students.where(is_valid).select(STUDENT_COLUMNS),
        departments,
        target.path,
        file_bytes,
    )

    exported = scan_students(XmlFolder(spark, target.path).records(ROW_TAG))
    if (actual := exported.where(~col("malformed")).count() + quarantined.count()) != (
        expected := students.count()
    ):
        raise ValueError(
            f"{actual} rows were written or set aside, but {table} has {expected}"
        )
    return exported.select(KEY, "name", "department")


@freeing_scratch()
def _write_documents(
    students: DataFrame, departments: DataFrame, folder: str, file_bytes: int
) -> None:
    department_codes = departments.groupBy(col("name").alias("department_name")).agg(
        F.min("id").alias("department")
    )
    joined = skew_join(
        students, department_codes, on="department_name", how="left", unique=True
    )
    # Row ids spread duplicate rows across files. Materialize them so a retried task writes the same records to each file.
    records = materialize(
        joined.select(
            _record().alias("record"), monotonically_increasing_id().alias("number")
        )
    )
    num_files = math.ceil(
        (records.agg(F.sum(octet_length("record"))).first()[0] or 1) / file_bytes
    )
    body = array_join(sort_array(collect_list("record")), "\n").alias("body")
    documents = records.groupBy(
        pmod(xxhash64("number"), lit(num_files)).alias("file")
    ).agg(body)
    path = format_string(
        "%d/students-%06d.xml", floor(col("file") / FILES_PER_SUBFOLDER), "file"
    )
    write_files(
        documents, path, concat(lit(_XML_HEADER), "body", lit(_XML_FOOTER)), folder
    )


def _record() -> Column:
    def wrap_if_not_null(prefix: str, value: Column, suffix: str) -> Column:
        return concat(lit(prefix), value, lit(suffix))

    return concat_ws(
        "",
        lit(f"<{ROW_TAG}"),
        wrap_if_not_null(' id="', escape_xml(col(KEY)), '"'),
        lit(">"),
        wrap_if_not_null("<name>", escape_xml(col("name")), "</name>"),
        wrap_if_not_null(
            "<department>", col("department").cast("string"), "</department>"
        ),
        lit(f"</{ROW_TAG}>"),
    )
