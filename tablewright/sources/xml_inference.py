"""Infer the schema of XML records and flatten them into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode_outer, from_xml, struct, when
from pyspark.sql.types import StructType

from tablewright.functions.xml import (
    CORRUPT_RECORD_COLUMN,
    PERMISSIVE_OPTIONS,
    is_well_formed,
)
from tablewright.operators.nested import flatten


def infer_record_schema(records_df: DataFrame, row_tag: str) -> StructType:
    """Infer a schema from all well-formed records, with fields sorted by name and given the narrowest type that fits."""
    spark = records_df.sparkSession
    valid_df = records_df.select("record").where(is_well_formed(col("record")))
    # PySpark exposes this inference only for an RDD of strings, which would serialize every record through Python.
    java_dataset = getattr(valid_df._jdf, "as")(spark._jvm.Encoders.STRING())
    inferred_schema = DataFrame(
        spark.read.options(rowTag=row_tag, **PERMISSIVE_OPTIONS)._jreader.xml(
            java_dataset
        ),
        spark,
    ).schema
    return StructType(
        [field for field in inferred_schema if field.name != CORRUPT_RECORD_COLUMN]
    )


def flatten_records(
    records_df: DataFrame, row_tag: str, column_list: Sequence[str] | None = None
) -> DataFrame:
    """Parse the records with their inferred schema and flatten every struct and array.

    The other columns of ``records_df`` are renamed to ``source_<name>``. A malformed record produces
    one row, with its text in ``source_malformed_text`` and null in every parsed field.

    :param column_list: column names to assign by position to the inferred fields, which are sorted by name.
    """
    schema = infer_record_schema(records_df, row_tag)
    names = schema.names if column_list is None else column_list
    if len(names) != len(schema):
        raise ValueError(
            f"the column list {list(names)} must have one name for each of {schema.names}"
        )
    permissive_schema = StructType(list(schema)).add(CORRUPT_RECORD_COLUMN, "string")
    record = col("record")
    fields = when(
        is_well_formed(record), from_xml(record, permissive_schema, PERMISSIVE_OPTIONS)
    )
    # Use a generator so the parsers run once per record; a plain column would be re-evaluated for each field.
    parsed_df = records_df.withColumn("parsed", explode_outer(array(fields)))
    malformed_text = when(col("parsed").isNull(), record).otherwise(
        col("parsed")[CORRUPT_RECORD_COLUMN]
    )
    source = struct(
        *(name for name in records_df.columns if name != "record"),
        malformed_text.alias("malformed_text"),
    )
    values = [
        when(malformed_text.isNull(), col("parsed")[old]).alias(new)
        for old, new in zip(schema.names, names)
    ]
    # The '@' prefix avoids collisions because XML names cannot start with it. Flattening strips it.
    return flatten(parsed_df.select(*values, source.alias("@source")))
