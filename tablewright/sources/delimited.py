"""Parse delimited text into typed rows with Hive text table semantics.

Every line is a row, including blank and header lines. There is no quoting or trimming, extra
fields are ignored, and a missing or unparseable field is null. Spark's CSV source skips blank
lines and cannot distinguish empty fields from missing ones, so lines are read as text and split.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructType

from tablewright.functions.names import quote_identifier, quote_literal
from tablewright.functions.text import INTEGER
from tablewright.runtime.files import Folder
from tablewright.warehouse.catalog import Warehouse


def parse_delimited(
    lines_df: DataFrame, line_column: str, schema: str, delimiter: str = ","
) -> DataFrame:
    """Split a column of lines into the columns of ``schema``."""
    return lines_df.selectExpr(*_typed_fields(line_column, schema, delimiter))


def ensure_delimited_table(
    warehouse: Warehouse, table: str, folder: str, schema: str, delimiter: str = ","
) -> DataFrame:
    """Register a directory of delimited files as ``table`` if that name does not exist yet, and read it.

    ``table`` is created as a typed view over an external text table, ``<table>_text``.
    """
    spark = warehouse.spark
    view_name = warehouse.table_name(table)
    if not spark.catalog.tableExists(view_name):
        text_table = warehouse.table_name(f"{table}_text")
        select_list = ", ".join(_typed_fields("value", schema, delimiter))
        location = quote_literal(Folder(spark, folder).require())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {text_table} (value string) USING text LOCATION {location}"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_name} AS SELECT {select_list} FROM {text_table}"
        )
    return spark.table(view_name)


def _typed_fields(line_column: str, schema: str, delimiter: str) -> list[str]:
    split_expr = (
        f"split({quote_identifier(line_column)}, {quote_literal(re.escape(delimiter))})"
    )
    select_exprs = []
    for index, field in enumerate(StructType.fromDDL(schema)):
        expr = f"get({split_expr}, {index})"
        if isinstance(field.dataType, IntegralType):
            expr = f"regexp_substr({expr}, {quote_literal(INTEGER)})"
        select_exprs.append(
            f"try_cast({expr} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        )
    return select_exprs
