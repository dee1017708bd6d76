"""Approximate profile statistics using fixed-size sketches, which require minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from tablewright.functions.nulls import all_not_null
from tablewright.functions.sketches import hll_sketch
from tablewright.runtime.sizes import limit_sketch_partitions

JOIN_KEYS = ("cust_id", "hq_duns", "gu_duns", "pre_seg_cd")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_per_segment(profiles: DataFrame) -> DataFrame:
    """Estimate distinct customers and ultimate parents per segment, merging the HLL sketches for the total."""
    segment_sketches = (
        limit_sketch_partitions(profiles)
        .groupBy("pre_seg_cd")
        .agg(
            count("*").alias("row_count"),
            hll_sketch(col("cust_id")).alias("customers"),
            hll_sketch(col("gu_duns")).alias("parents"),
            lit(False).alias("is_total"),
        )
    )
    total = segment_sketches.agg(
        lit(None),
        zeroifnull(F.sum("row_count")),
        hll_union_agg("customers"),
        hll_union_agg("parents"),
        lit(True),
    )
    return segment_sketches.union(total).select(
        "is_total",
        "pre_seg_cd",
        "row_count",
        hll_sketch_estimate("customers").alias("customer_estimate"),
        hll_sketch_estimate("parents").alias("parent_estimate"),
    )


def estimate_revenue_quantiles(
    profiles: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 revenue per segment, with a relative rank error of at most ``rank_error``."""
    quantiles = percentile_approx(
        "rev_profile", list(PERCENTILES.values()), int(1 / rank_error)
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return (
        limit_sketch_partitions(profiles.where(all_not_null("rev_profile")))
        .groupBy("pre_seg_cd")
        .agg(count("*").alias("value_count"), *quantile_columns)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = JOIN_KEYS, min_support: float = 0.01
) -> DataFrame:
    """Return each column's non-null values with a relative frequency of at least ``min_support``.

    A Misra-Gries sketch finds a few hundred candidates per column, and a second pass counts them.
    """
    candidates = (
        limit_sketch_partitions(df)
        .freqItems(list(columns), support=min_support / 2)
        .first()
    )
    masked_df = df.select(
        *(
            when(col(name).isin(values), col(name).cast("string")).alias(name)
            for name, values in zip(columns, candidates, strict=True)
        )
    )
    grouped = masked_df.unpivot([], list(columns), "column_name", "key_value").groupBy(
        "column_name", "key_value"
    )
    return (
        grouped.agg(count("*").alias("row_estimate"))
        .withColumn(
            "total_rows", F.sum("row_estimate").over(Window.partitionBy("column_name"))
        )
        .where(
            col("key_value").isNotNull()
            & (col("row_estimate") / col("total_rows") >= min_support)
        )
    )
