"""Load the department lookup table and resolve department codes to names."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.operators.joins import lookup
from tablewright.sources.delimited import ensure_delimited_table, parse_delimited
from tablewright.warehouse.catalog import Warehouse

DEPARTMENT_SCHEMA = "id int, name string"


def parse_departments(lines: DataFrame, line_column: str = "line_text") -> DataFrame:
    """Parse each line of the department file into ``id`` and ``name``. A header line gets a null id."""
    return parse_delimited(lines, line_column, DEPARTMENT_SCHEMA)


def department_table(
    warehouse: Warehouse, folder: str, table: str = "department"
) -> DataFrame:
    """Read the department table by name, creating it over ``folder`` if it does not exist."""
    return ensure_delimited_table(warehouse, table, folder, DEPARTMENT_SCHEMA)


def with_department_name(
    df: DataFrame, departments: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Add ``department_name`` by joining ``department`` to the department id, producing one row per match.

    Rows with an unknown code are dropped by default. With ``how="left"`` they are kept, and
    ``department_known`` distinguishes them from rows whose department has a null name.
    """
    column_mapping = {"department_name": "name"}
    if how == "inner":
        return lookup(df, "department", departments, "id", column_mapping)
    flagged = departments.withColumn("known", lit(True))
    joined = lookup(
        df,
        "department",
        flagged,
        "id",
        {**column_mapping, "department_known": "known"},
        how,
    )
    return joined.fillna({"department_known": False})
