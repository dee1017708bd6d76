"""Load XML files with different layouts into one flat table, mapping fields to column lists by position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    lit,
    size,
    sort_array,
    when,
)

from tablewright.functions.xml import parse_record_fields
from tablewright.operators.joins import skew_join
from tablewright.operators.nested import flatten
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.sources.xml_files import XmlFolder
from tablewright.sources.xml_records import read_records
from tablewright.warehouse.catalog import Warehouse, require_new_table, save_new_table

_ORIGIN_COLUMNS = ("file_name", "record_no")


def distinct_fields(names: Column) -> Column:
    """Aggregate arrays into their distinct names, sorted by code point. Identical layouts are deduplicated first."""
    return sort_array(
        array_distinct(F.flatten(collect_set(sort_array(array_distinct(names)))))
    )


@freeing_scratch()
def load_by_column_lists(
    files: XmlFolder,
    row_tag: str,
    column_lists: Sequence[Sequence[str]],
    warehouse: Warehouse,
    table: str,
) -> DataFrame:
    """Save the well-formed records as a new table and return its contents.

    Each file's fields are sorted by code point and mapped to the first column list of the same length.
    Values remain strings. A repeated field produces one row per occurrence, indexed by ``<name>_pos``,
    and columns missing from a file's list are null. Files that match no list are reported, with their
    fields, in ``<table>_unfit_files``.
    """
    target_table = warehouse.table_name(table)
    unmatched_table = warehouse.table_name(f"{table}_unfit_files")
    require_new_table(warehouse.spark, target_table)
    positions = _positions_by_field_count(column_lists)

    records_df = read_records(
        files.spark,
        files.path,
        row_tag,
        details={"file_path": col("_metadata.file_path")},
    )
    parsed_df = materialize(
        records_df.withColumn("fields", parse_record_fields(col("record"))).drop(
            "record"
        )
    )
    valid_df = parsed_df.where(col("fields").isNotNull())
    layout = distinct_fields(col("fields.name")).alias("layout")
    layouts_df = materialize(valid_df.groupBy("file_path", "file_name").agg(layout))
    has_matching_list = size("layout").isin([len(names) for names in column_lists])
    save_new_table(
        layouts_df.where(~has_matching_list).withColumnRenamed("layout", "fields"),
        unmatched_table,
    )

    def extract_values(name: str) -> Column:
        position = coalesce(
            *(
                when(size("layout") == field_count, index)
                for field_count, index in positions[name].items()
            )
        )
        return F.filter(
            "fields", lambda field: field["name"] == get("layout", position)
        )["text"].alias(name)

    matched_df = _with_layout(valid_df, layouts_df).where(has_matching_list)
    return save_new_table(
        flatten(matched_df.select(*_ORIGIN_COLUMNS, *map(extract_values, positions))),
        target_table,
    )


def _with_layout(records_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Add each file's ``layout`` to its records, joining only layouts that differ from the most common one.

    Paths compress so well that Spark would underestimate a lookup table of very many files and broadcast it.
    """
    most_common = layouts_df.groupBy("layout").count().orderBy(desc("count")).first()
    default_layout = lit(most_common.layout if most_common else []).cast(
        "array<string>"
    )
    overrides_df = materialize(
        layouts_df.where(col("layout") != default_layout).select("file_path", "layout")
    )
    joined_df = skew_join(
        records_df, overrides_df, on="file_path", how="left", unique=True
    )
    return joined_df.withColumn("layout", coalesce("layout", default_layout))


def _positions_by_field_count(
    column_lists: Sequence[Sequence[str]],
) -> dict[str, dict[int, int]]:
    """Map each column name to its field position, keyed by the file's field count."""
    names_by_count: dict[int, Sequence[str]] = {}
    for names in column_lists:
        if len({name.lower() for name in (*names, *_ORIGIN_COLUMNS)}) < len(
            names
        ) + len(_ORIGIN_COLUMNS):
            raise ValueError(
                f"the column list {list(names)} repeats a name, or has one of {list(_ORIGIN_COLUMNS)}"
            )
        names_by_count.setdefault(len(names), names)
    positions: dict[str, dict[int, int]] = {}
    for field_count, names in names_by_count.items():
        for position, name in enumerate(names):
            positions.setdefault(name, {})[field_count] = position
    return positions
