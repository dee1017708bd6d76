"""Flatten nested records of any schema into top-level columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode_outer
from pyspark.sql.types import ArrayType, StructField, StructType

from tablewright.functions.names import sanitize_column_name, column, make_unique_name


def flatten(df: DataFrame, explode_arrays: bool = True) -> DataFrame:
    """Flatten all structs and arrays at any depth. Maps and scalar columns pass through unchanged.

    A struct expands to one column per field, named ``parent_field`` and sanitized. An array is
    exploded to one row per element, with its zero-based position in ``name_pos``. Rows with a null
    or empty array are kept, and separate arrays produce a Cartesian product. Nested columns are
    expanded from left to right and the resulting columns are appended. Name collisions are
    resolved with a numeric suffix.

    :param explode_arrays: if false, arrays at any depth are dropped and the row count is unchanged.
    """
    while field := next(
        (f for f in df.schema if isinstance(f.dataType, (StructType, ArrayType))), None
    ):
        other_cols = [name for name in df.columns if name != field.name]
        if isinstance(field.dataType, StructType):
            expanded_cols = _flatten_struct_fields(field, other_cols)
        elif explode_arrays:
            position_col = make_unique_name(f"{field.name}_pos", df.columns)
            expanded_cols = [
                posexplode_outer(column(field.name)).alias(position_col, field.name)
            ]
        else:
            expanded_cols = []
        df = df.select(*map(column, other_cols), *expanded_cols)
    return df


def drop_arrays(df: DataFrame) -> DataFrame:
    """Drop all top-level array columns. Arrays nested in structs are kept."""
    return df.select(
        *(
            column(field.name)
            for field in df.schema
            if not isinstance(field.dataType, ArrayType)
        )
    )


def _flatten_struct_fields(
    struct: StructField, existing_names: list[str]
) -> list[Column]:
    names = list(existing_names)
    fields = []
    for child in struct.dataType.names:
        names.append(
            make_unique_name(sanitize_column_name(f"{struct.name}.{child}"), names)
        )
        fields.append(column(struct.name).getField(child).alias(names[-1]))
    return fields
