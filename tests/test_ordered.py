"""Sliced window operations match Spark's built-in window functions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, rank, spark_partition_id

from tablewright.operators.ordered import (
    Groups,
    GroupSum,
    Lead,
    Lag,
    RunningSum,
    rank_descending,
)
from tablewright.runtime.session import create_local_dataframe, using_settings
from tests.support import assert_rows, get_final_plan, rows_of


def events(spark):
    rng = random.Random(3)
    keys = (
        ["hot"] * 300 + [None] * 200 + [rng.choice("abcdefghxyz") for _ in range(100)]
    )
    times = [None, *rng.sample(range(10_000), len(keys) - 1)]
    rows = [
        (key, time, rng.choice([None, "p", "q"]), rng.randrange(-3, 9))
        for key, time in zip(keys, times)
    ]
    return create_local_dataframe(
        spark, rows, "key string, time int, value string, amount int"
    )


def test_lag_lead_and_sums_match_builtin_windows_across_slices(spark, at_any_size):
    events_df, amount = events(spark), col("amount")
    window = Window.partitionBy("key").orderBy("time")
    expected_df = events_df.select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy("key")),
    )
    scans = {
        "before": Lag("value"),
        "after": Lead("value"),
        "sum": RunningSum(amount),
        "all": GroupSum(amount),
    }
    with using_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert_rows(
            Groups.of(events_df, "key").scan(["time"], **scans).rows(),
            rows_of(expected_df),
        )


def test_hot_key_is_split_across_partitions(spark, as_if_large):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = (
            Groups.of(events(spark), "key")
            .scan(["time"], place=RunningSum(lit(1)))
            .rows()
        )
        rows = rows_of(numbered_df.select("key", "place", spark_partition_id()))
    assert sorted(row_number for key, row_number, _ in rows if key == "hot") == list(
        range(1, 301)
    )
    assert len({partition_id for key, _, partition_id in rows if key == "hot"}) > 3


def test_rank_handles_ties_and_avoids_single_partition(spark, at_any_size):
    events_df = events(spark)
    ranked_df = rank_descending(events_df, "amount", "rank")
    assert "SinglePartition" not in get_final_plan(ranked_df)
    assert_rows(
        ranked_df,
        rows_of(
            events_df.withColumn("rank", rank().over(Window.orderBy(desc("amount"))))
        ),
    )
