"""Read a dataset: a directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECK_RESULTS_SCHEMA = """
    test_case_id string, test_scenario string, records_count int,
    expected_result string, test_result string, run_time timestamp"""

SCHEMAS = {
    "student_exports": "file_name string, xml_text string",
    "student_deltas": "file_name string, batch_no int, arrived_at timestamp, xml_text string",
    "student_changes": """
        change_id bigint, batch_no int, changed_at timestamp, st_id string, department bigint, name string,
        contact struct<email: string, address: struct<city: string, post_code: string>, phones: array<string>>,
        courses array<struct<
            `@code`: string, `term name`: string, `credit-points`: int, `attendance%`: int, marks: array<int>>>,
        timetable array<array<int>>""",
    "student_returns": """
        change_id bigint, batch_no int, changed_at timestamp, st_id string, department bigint, name string""",
    "students": "st_id string, name string, department_name string",
    "department_lines": "line_no bigint, line_text string",
    "job_files": "file_path string, folder string, file_text string",
    "business_profiles": """
        cust_id string, cust_id_type string, hq_duns string, gu_duns string,
        rev_profile decimal(14, 2), pre_seg_cd string, loaded_at timestamp""",
    "legal_entities": "le_id bigint, entity_country string, duns string, duns_lineage string, loaded_at timestamp",
    "named_accounts": "naspl string, gu_duns_number string, cus_seg string, loaded_at timestamp",
    "hierarchy_details": "cust_id string, marketing_primary_segment_code string, marketing_primary_segment string",
    "suite_results": _CHECK_RESULTS_SCHEMA,
    "suite_history": _CHECK_RESULTS_SCHEMA,
}


def table_schema(table: str) -> StructType:
    """Return the schema of a dataset table."""
    return StructType.fromDDL(SCHEMAS[table])


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
