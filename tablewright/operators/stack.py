"""Rename, cast and union DataFrames by column position or name."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewright.functions.names import column


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position. Requires exactly one name per column."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"{len(names)} names {list(names)} do not fit {len(df.columns)} columns {df.columns}"
        )
    return df.toDF(*names)


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match ``schema`` by position, ignoring their current names."""
    return conform_by_name(rename_by_position(df, schema.names), schema)


def conform_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema`` by case-insensitive name. Fails on missing or extra columns."""
    names = [name.lower() for name in df.columns]
    if sorted(names) != sorted(name.lower() for name in schema.names):
        raise ValueError(f"the columns {df.columns} do not match {schema.names}")
    return df.toDF(*names).select(
        *(
            column(field.name.lower()).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def union_all(dfs: Iterable[DataFrame], by_name: bool = False) -> DataFrame:
    """Union DataFrames by position (using the first one's column names) or by name, keeping duplicates.

    With ``by_name``, missing columns are filled with null. The union is built as a balanced tree,
    because appending DataFrames one at a time would reanalyse the growing plan at each step.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle], by_name)
    right = union_all(dfs[middle:], by_name)
    return (
        left.unionByName(right, allowMissingColumns=True)
        if by_name
        else left.union(right)
    )
