"""Segment code-to-label mappings, which are available only in the marketing detail rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tablewright.functions.nulls import all_not_null
from tablewright.functions.ordering import first_value_by, desc_sort_key
from tablewright.operators.stack import union_all
from tablewright.runtime.scratch import materialize_if_needed

CODE = "segment_code"
LABEL = "marketing_primary_segment"


def get_segment_labels(details: DataFrame) -> DataFrame:
    """Return the distinct (code, label) pairs; a code with two labels yields two rows."""
    return materialize_if_needed(_code_label_pairs(details).distinct())


def get_most_frequent_labels(details: DataFrame) -> DataFrame:
    """Return the most frequent label for each code."""
    label_counts = (
        _code_label_pairs(details)
        .groupBy(CODE, LABEL)
        .agg(count("*").alias("detail_rows"))
    )
    return materialize_if_needed(
        label_counts.groupBy(CODE).agg(_most_frequent_label().alias(LABEL))
    )


def audit_segment_codes(
    details: DataFrame, profiles: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each code's usage counts and status: 'unlabelled', 'ambiguous', 'unused' or 'ok'."""
    usage_counts = [
        _code_label_pairs(details)
        .groupBy(CODE, LABEL)
        .agg(count("*").alias("detail_rows")),
        profiles.groupBy(col("pre_seg_cd").alias(CODE)).agg(
            count("*").alias("profile_rows")
        ),
        accounts.groupBy(col("cus_seg").alias(CODE)).agg(
            count("*").alias("account_rows")
        ),
    ]
    status = (
        when(col("main_label").isNull(), "unlabelled")
        .when(col("label_count") > 1, "ambiguous")
        .when(col("profile_rows") + col("account_rows") == 0, "unused")
        .otherwise("ok")
    )
    return (
        union_all(usage_counts, by_name=True)
        .where(all_not_null(CODE))
        .groupBy(CODE)
        .agg(
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("detail_rows", "profile_rows", "account_rows")
            ),
            count("detail_rows").alias("label_count"),
            _most_frequent_label().alias("main_label"),
        )
        .withColumn("status", status)
    )


def _code_label_pairs(details: DataFrame) -> DataFrame:
    return details.select(col("marketing_primary_segment_code").alias(CODE), LABEL)


def _most_frequent_label() -> Column:
    return first_value_by(col(LABEL), desc_sort_key(col("detail_rows")))
