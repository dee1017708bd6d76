"""Plans that ingest XML and delimited files and validate them before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablewright.operators.stack import union_all
from tablewright.plans.staging import (
    StagingWarehouse,
    read_departments,
    read_student_column_list,
)
from tablewright.runtime.scratch import freeing_scratch
from tablewright.sources.column_list import read_column_list
from tablewright.sources.dataset import read_table
from tablewright.sources.xml_files import XmlArchive
from tablewright.sources.xml_inference import flatten_records
from tablewright.sources.xml_layouts import load_by_column_lists
from tablewright.students.checked_load import CheckedLoad
from tablewright.students.departments import department_table
from tablewright.students.export import export_roster
from tablewright.students.feed_checks import (
    audit_deliveries,
    check_schema_drift,
    infer_fields,
    find_rejected_records,
)
from tablewright.students.loads import ROSTER_BATCH
from tablewright.students.records import ROW_TAG, scan_students, build_student_rows
from tablewright.students.table_checks import compare_with_roster
from tablewright.warehouse.catalog import save_new_table

STUDENT_CHECKS = "suite/student_keys.sql"

# Column lists for deliveries with more than the usual three fields, and the combined schema of all column lists.
WIDER_COLUMN_LISTS = (
    "st_id,study_mode,department,name",
    "st_id,average_mark,credit_points,department,name",
)
LISTED_COLUMNS = """
    file_name string, record_no int, st_id string, study_mode string, average_mark string,
    credit_points string, name string, department_pos int, department string"""


def student_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full XML roster into a students table, resolving department codes to names."""
    staging = StagingWarehouse(spark, data_dir)
    return staging.student_loader().initial_load(staging.roster())


def student_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all XML deliveries into the students table as one delta, and publish a new version."""
    staging = StagingWarehouse(spark, data_dir)
    staging.register("students")
    return staging.student_loader().incremental_load(staging.deliveries())


def student_rebuild_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: rebuild batch by batch, stop before the last version switch, and restart."""
    staging = StagingWarehouse(spark, data_dir)
    loader = staging.student_loader()
    roster = staging.roster()
    deliveries = staging.deliveries()
    last_batch = max(deliveries.batches(), default=ROSTER_BATCH)
    table = loader.open_table()
    for version in loader.rebuild_steps(table, roster, deliveries):
        if version.batch == last_batch:
            break
        table.switch(version)
    return loader.rebuild(roster, deliveries)


def student_checked_load(
    spark: SparkSession, data_dir: str, limit: float = 2
) -> DataFrame:
    """Merge and validate each delivery, withholding it if a check's failures exceed ``limit`` times the baseline."""
    staging = StagingWarehouse(spark, data_dir)
    staging.register("students")
    (checks,) = staging.sql_files(col("file_path") == STUDENT_CHECKS)
    return CheckedLoad(staging.student_loader(), checks, limit).run(
        staging.deliveries()
    )


def student_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the students table as XML roster files, and read them back."""
    staging = StagingWarehouse(spark, data_dir)
    staging.register("students")
    export_dir = staging.warehouse.path("roster")
    return export_roster(
        staging.warehouse,
        "students",
        read_departments(spark, data_dir),
        export_dir,
        "unwritable_students",
    )


def xml_column_list_load(
    spark: SparkSession, data_dir: str, wider_lists: Sequence[str] = WIDER_COLUMN_LISTS
) -> DataFrame:
    """Save the deliveries as one flat table, matching each file to a column list by field count."""
    staging = StagingWarehouse(spark, data_dir)
    wider_files = (
        staging.text_file(f"columns/wider_{index}.txt", text)
        for index, text in enumerate(wider_lists)
    )
    column_lists = [
        read_column_list(spark, path)
        for path in (staging.column_list_file(), *wider_files)
    ]
    flat_df = load_by_column_lists(
        staging.deliveries(),
        ROW_TAG,
        column_lists,
        staging.warehouse,
        "listed_deliveries",
    )
    return flat_df.to(StructType.fromDDL(LISTED_COLUMNS))


def student_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the roster files into typed rows, flagging malformed records."""
    students_df = scan_students(
        StagingWarehouse(spark, data_dir).roster().records(ROW_TAG)
    )
    return students_df.withColumn("record_no", col("record_no").cast("int"))


def department_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the department file through an external table over its directory."""
    staging = StagingWarehouse(spark, data_dir)
    return department_table(staging.warehouse, staging.department_folder())


def student_xml_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that schema inference finds in the roster and in the deliveries."""
    feed_tables = {"export": "student_exports", "delta": "student_deltas"}
    documents_df = union_all(
        read_table(spark, data_dir, table).select(lit(feed).alias("feed"), "xml_text")
        for feed, table in feed_tables.items()
    )
    return infer_fields(XmlArchive(documents_df).records(ROW_TAG))


def xml_inferred_flat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deliveries as a flat table with a schema inferred from their records."""
    flat_df = flatten_records(_read_delta_records(spark, data_dir), ROW_TAG)
    return save_new_table(
        flat_df,
        StagingWarehouse(spark, data_dir).warehouse.table_name("flat_deliveries"),
    )


def student_xml_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delta files whose schema has drifted from the column list."""
    return check_schema_drift(
        read_table(spark, data_dir, "student_deltas"),
        read_student_column_list(spark, data_dir),
    )


@freeing_scratch()
def student_delta_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records with their raw text, and return their source location and rejection reason."""
    rejected_df = find_rejected_records(
        _read_delta_records(spark, data_dir), read_departments(spark, data_dir)
    )
    return save_new_table(
        rejected_df,
        StagingWarehouse(spark, data_dir).warehouse.table_name("student_quarantine"),
    ).drop("record")


def student_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delta files that are duplicates or arrived late, after a newer batch had started."""
    return audit_deliveries(read_table(spark, data_dir, "student_deltas"))


def student_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the students table against the XML roster and return the mismatches."""
    records_df = XmlArchive(read_table(spark, data_dir, "student_exports")).records(
        ROW_TAG
    )
    roster_df = build_student_rows(records_df, read_departments(spark, data_dir))
    return compare_with_roster(read_table(spark, data_dir, "students"), roster_df)


def _read_delta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return XmlArchive(
        read_table(spark, data_dir, "student_deltas").drop("arrived_at")
    ).records(ROW_TAG)
