"""Parse raw ``<student>`` XML records into rows of the students table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, get

from tablewright.functions.text import strict_bigint, strip_whitespace
from tablewright.functions.xml import parse_record_fields
from tablewright.operators.nested import flatten
from tablewright.operators.stack import rename_by_position
from tablewright.students.departments import with_department_name

ROW_TAG = "student"
KEY = "st_id"
STUDENT_COLUMNS = ["st_id", "name", "department_name"]

# The XML fields to extract. A column list maps to them by position.
FIELDS = ("_id", "department", "name")
DEFAULT_COLUMN_LIST = ("st_id", "department", "name")


def parse_students(records: DataFrame) -> DataFrame:
    """Parse the ``record`` column, adding ``FIELDS`` and a ``malformed`` flag. Malformed records get null fields.

    ``department`` holds the text of every department element; ``name`` holds the text of the first name element.
    """

    def get_field_values(name: str, is_attribute: bool = False) -> Column:
        matches = F.filter(
            "fields",
            lambda field: (field["name"] == name)
            & (field["is_attribute"] == is_attribute),
        )
        return matches["text"]

    # Wrap the parser in a generator so it runs once per record; each filter would re-evaluate a plain column.
    parsed_df = records.withColumn(
        "fields", explode_outer(array(parse_record_fields(col("record"))))
    )
    return parsed_df.select(
        *records.columns,
        get(get_field_values("_id", is_attribute=True), 0).alias("_id"),
        get_field_values("department").alias("department"),
        get(get_field_values("name"), 0).alias("name"),
        col("fields").isNull().alias("malformed"),
    )


def parse_department_code(text: Column) -> Column:
    """Trim a department element's text and parse it as an integer code, returning null if invalid."""
    return strict_bigint(strip_whitespace(text))


def scan_students(records: DataFrame) -> DataFrame:
    """Return one typed row per department element, or a single row if the record has none or is malformed."""
    exploded_df = parse_students(records).withColumn(
        "department", explode_outer("department")
    )
    return exploded_df.select(
        *(name for name in records.columns if name != "record"),
        col("_id").alias(KEY),
        "name",
        parse_department_code(col("department")).alias("department"),
        "malformed",
    )


def build_student_rows(
    records: DataFrame,
    departments: DataFrame,
    column_list: Sequence[str] = DEFAULT_COLUMN_LIST,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build student rows from XML records, one per department element and matching ``departments`` row.

    Malformed records and missing, non-integer or unknown department codes produce no rows.

    :param column_list: column names for ``FIELDS``, matched by position.
    :param keep: columns of ``records`` to pass through to the output.
    """
    if len(column_list) != len(FIELDS):
        raise ValueError(
            f"the column list {list(column_list)} must have one name for each of {list(FIELDS)}"
        )
    renamed_df = rename_by_position(
        parse_students(records).select(*FIELDS, *keep), [*column_list, *keep]
    )
    typed_df = flatten(renamed_df).withColumn(
        "department", parse_department_code(col("department"))
    )
    return with_department_name(typed_df, departments).select(*STUDENT_COLUMNS, *keep)
