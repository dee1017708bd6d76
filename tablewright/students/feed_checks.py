"""Pre-load data quality checks for XML deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    get,
    inline,
    lit,
    nullif,
    octet_length,
    row_number,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from tablewright.functions.ordering import first_value_by
from tablewright.functions.text import DECIMAL, strict_bigint, strip_whitespace
from tablewright.functions.xml import let, parse_record_fields
from tablewright.operators.joins import anti_join, skew_join
from tablewright.runtime.scratch import materialize_if_needed
from tablewright.sources.xml_files import XmlArchive
from tablewright.sources.xml_layouts import distinct_fields
from tablewright.students.records import (
    FIELDS,
    KEY,
    ROW_TAG,
    parse_department_code,
    parse_students,
)

# Ordered from narrowest to widest: each type can hold the values of those before it.
_WIDENING_TYPES = ["bigint", "double", "string"]


def infer_fields(records: DataFrame, feed_column: str = "feed") -> DataFrame:
    """Infer each feed's schema from its well-formed records: field position by name, type, repetition and frequency."""

    def infer_type_index(text: Column) -> Column:
        value = strip_whitespace(text)
        return (
            when(strict_bigint(value).isNotNull(), 0)
            .when(value.rlike(DECIMAL), 1)
            .when(value != "", 2)
        )

    def flag_repeated_fields(fields: Column) -> Column:
        def build_repeat_flags(names: Column) -> Column:
            return transform(
                names, lambda name, index: array_position(names, name) <= index
            )

        return arrays_zip(
            fields["name"], fields["text"], let(fields["name"], build_repeat_flags)
        )

    field_stats = (
        records.select(
            feed_column,
            inline(let(parse_record_fields(col("record")), flag_repeated_fields)),
        )
        .toDF(feed_column, "name", "text", "is_repeat")
        .groupBy(feed_column, "name")
        .agg(
            F.max(infer_type_index(col("text"))).alias("type"),
            bool_or("is_repeat").alias("is_repeated"),
            count_if(~col("is_repeat")).alias("record_count"),
        )
    )
    return field_stats.select(
        feed_column,
        col("name").alias("field_name"),
        row_number()
        .over(Window.partitionBy(feed_column).orderBy("name"))
        .alias("field_no"),
        coalesce(get(lit(_WIDENING_TYPES), "type"), lit("string")).alias("value_type"),
        "is_repeated",
        "record_count",
    )


def check_schema_drift(deltas: DataFrame, column_list: Sequence[str]) -> DataFrame:
    """Check whether each file's fields can safely be renamed by position.

    The status is 'empty', 'count_mismatch' if the rename would fail, 'shifted' if it would
    succeed but mislabel the fields, or 'ok'.
    """
    file_keys = ["file_name", "batch_no"]
    records = XmlArchive(deltas.select(*file_keys, "xml_text")).records(ROW_TAG)
    record_fields = records.select(
        *file_keys,
        lit(1).alias("records"),
        parse_record_fields(col("record"))["name"].alias("names"),
    )
    file_stats = (
        record_fields.unionByName(deltas.select(file_keys), allowMissingColumns=True)
        .groupBy(file_keys)
        .agg(
            count("names").alias("record_count"),
            (count("records") - count("names")).alias("malformed_count"),
            distinct_fields(col("names")).alias("names"),
        )
    )
    status = (
        when(col("record_count") == 0, "empty")
        .when(size("names") != len(column_list), "count_mismatch")
        .when(col("names") == lit(list(FIELDS)), "ok")
        .otherwise("shifted")
    )
    return file_stats.withColumns(
        {"field_names": array_join("names", ","), "status": status}
    ).drop("names")


def find_rejected_records(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the records and individual department elements that a load would drop, each with a ``reason``."""
    exploded = parse_students(records).withColumn("child", explode_outer("department"))
    exploded = exploded.select(
        *records.columns,
        col("_id").alias(KEY),
        strip_whitespace(col("child")).alias("department_text"),
        parse_department_code(col("child")).alias("id"),
        "malformed",
    )
    reason = (
        when(col("malformed"), "malformed")
        .when(col("department_text").isNull(), "no_department")
        .when(col("id").isNull(), "bad_department")
        .otherwise("unknown_department")
    )
    return (
        anti_join(exploded, departments, "id")
        .withColumn("reason", reason)
        .drop("id", "malformed")
    )


def audit_deliveries(deltas: DataFrame) -> DataFrame:
    """Report whether each file arrived after a newer batch had started, and which file it duplicates, if any.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    byte_count = octet_length("xml_text").cast("bigint")
    digest = when(byte_count > 0, unhex(sha2("xml_text", 256)))
    file_metadata = deltas.select(
        "file_name",
        "batch_no",
        "arrived_at",
        byte_count.alias("byte_count"),
        digest.alias("digest"),
    )
    files = materialize_if_needed(file_metadata)

    # The unpartitioned window is safe because it holds only one row per batch.
    newer_batches_window = Window.orderBy(desc("batch_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = files.groupBy("batch_no").agg(
        F.min(F.min("arrived_at")).over(newer_batches_window).alias("newer_began_at")
    )
    originals = (
        files.groupBy("digest")
        .agg(
            first_value_by(col("file_name"), col("arrived_at")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    audited = skew_join(
        files, materialize_if_needed(originals), on="digest", how="left", unique=True
    )
    return skew_join(
        audited,
        materialize_if_needed(cutoffs),
        on="batch_no",
        unique=True,
        keys_like=files,
    ).select(
        "file_name",
        "batch_no",
        "arrived_at",
        "byte_count",
        coalesce(col("newer_began_at") < col("arrived_at"), lit(False)).alias(
            "is_late"
        ),
        nullif("original", "file_name").alias("copy_of"),
    )
