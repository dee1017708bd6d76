"""Data quality checks for the students table: duplicate keys, roster mismatches and overlap with pending deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_estimate,
    lit,
    rint,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.nulls import all_not_null
from tablewright.functions.sketches import hll_sketch
from tablewright.functions.text import ascii_lower
from tablewright.operators.joins import skew_join
from tablewright.runtime.scratch import materialize_if_needed
from tablewright.runtime.sizes import limit_sketch_partitions
from tablewright.students.records import KEY, STUDENT_COLUMNS

# With this many IDs in a batch's sketch, the estimated match rate has a standard error of at most 0.4%.
_SKETCH_SIZE = 16_384


def find_duplicate_keys(students: DataFrame) -> DataFrame:
    """Find duplicate IDs, ignoring case and padding, and count their distinct spellings and row variants."""
    return (
        students.withColumn("clean_id", normalize_id(col(KEY)))
        .where(col("clean_id") != "")
        .groupBy("clean_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(KEY).alias("spelling_count"),
            count_distinct(struct("name", "department_name")).alias("variant_count"),
        )
        .where(col("row_count") > 1)
    )


def normalize_id(student_id: Column) -> Column:
    """Trim surrounding spaces from an ID and lowercase its ASCII letters."""
    return ascii_lower(trim(student_id))


def compare_with_roster(students: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the students whose sets of names and departments differ between the table and the roster.

    To avoid collecting the sets, rows are counted by (name, department) pair, by name and by
    department. Two sets differ if any value appears on only one side.
    """
    combined_df = roster.select(*STUDENT_COLUMNS, lit(True).alias("exported")).union(
        students.select(*STUDENT_COLUMNS, lit(False))
    )
    value_counts = (
        combined_df.where(all_not_null(KEY))
        .groupingSets(
            [STUDENT_COLUMNS, [KEY, "name"], [KEY, "department_name"]], *STUDENT_COLUMNS
        )
        .agg(
            (grouping("department_name") == 1).alias("is_name"),
            (grouping("name") == 1).alias("is_department"),
            count_if("exported").alias("export_rows"),
            count_if(~col("exported")).alias("table_rows"),
        )
    )
    is_unmatched = (col("export_rows") == 0) | (col("table_rows") == 0)
    per_student = value_counts.groupBy(KEY).agg(
        F.sum(when(col("is_name"), col("export_rows"))).alias("export_rows"),
        F.sum(when(col("is_name"), col("table_rows"))).alias("table_rows"),
        bool_or(is_unmatched).alias("differs"),
        bool_or(is_unmatched & col("is_name")).alias("name_differs"),
        bool_or(is_unmatched & col("is_department")).alias("department_differs"),
    )
    status = when(col("table_rows") == 0, "only_export").when(
        col("export_rows") == 0, "only_table"
    )
    return per_student.where("differs").select(
        KEY,
        status.otherwise("differs").alias("status"),
        "export_rows",
        "table_rows",
        *(
            when(~is_unmatched, col(flag)).alias(flag)
            for flag in ("name_differs", "department_differs")
        ),
    )


def estimate_overlap(
    changes: DataFrame, students: DataFrame, sketch_size: int = _SKETCH_SIZE
) -> DataFrame:
    """Estimate the number of existing and new students in each batch.

    Each batch's sketch contains the IDs with the smallest hashes, and only those are looked up. Unlike
    intersecting two sketches, this stays accurate when the table is much larger than the batch.
    """
    batch_stats = materialize_if_needed(
        limit_sketch_partitions(changes)
        .groupBy("batch_no")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(hll_sketch(col(KEY))).alias("student_estimate"),
        )
    )
    normalized_hash = xxhash64(lit("overlap"), KEY) / 2.0**64 + 0.5
    sampled_keys = (
        skew_join(
            changes.select("batch_no", KEY).where(all_not_null(KEY)),
            batch_stats,
            on="batch_no",
            unique=True,
        )
        .where(normalized_hash * col("student_estimate") <= sketch_size)
        .select("batch_no", KEY)
        .distinct()
    )
    existing_keys = students.select(KEY).distinct().withColumn("known", lit(1))
    match_rates = (
        skew_join(
            materialize_if_needed(sampled_keys),
            existing_keys,
            on=KEY,
            how="left",
            unique=True,
        )
        .groupBy("batch_no")
        .agg((count("known") / count("*")).alias("known_share"))
    )
    known_count = zeroifnull(rint(col("known_share") * col("student_estimate"))).cast(
        "bigint"
    )
    return batch_stats.join(match_rates, "batch_no", "left").select(
        *batch_stats.columns,
        known_count.alias("known_estimate"),
        (col("student_estimate") - known_count).alias("new_estimate"),
    )
