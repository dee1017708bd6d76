"""Tests that skew joins return the same rows as standard joins and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tablewright.operators.bloom import split_by_bloom_filter
from tablewright.operators.joins import lookup, skew_join
from tablewright.operators.merge import require_unique, upsert, upsert_by_rank
from tablewright.runtime.session import create_local_dataframe, using_settings
from tablewright.runtime.sizes import collect_bounded
from tests.support import assert_rows, get_final_plan, rows_of


def create_keyed_df(spark, key_counts, value_col):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return create_local_dataframe(
        spark,
        [(key, i % 500) for i, key in enumerate(keys)],
        f"key string, {value_col} int",
    )


def max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join_with_hot_keys_on_either_side(
    spark, as_if_large, how
):
    left_df = create_keyed_df(
        spark,
        {"left": 300, "both": 150, "right": 1, "only left": 150, None: 150, "cold": 2},
        "a",
    )
    right_df = create_keyed_df(
        spark,
        {"left": 2, "both": 150, "right": 300, "only right": 150, None: 150, "cold": 1},
        "b",
    )
    joined_df = skew_join(left_df, right_df, on="key", how=how)
    plan = get_final_plan(joined_df)
    assert "_salt_0" in plan
    assert ("_salt_1" in plan) == (how in ("inner", "left"))
    assert_rows(joined_df, rows_of(left_df.join(right_df, "key", how)))


def test_multiway_skew_join_matches_chained_joins(spark, at_any_size):
    left_df = create_keyed_df(spark, {"a": 200, "b": 1, "c": 2, None: 3, "d": 1}, "x")
    first_df = create_keyed_df(spark, {"a": 2, "b": 200}, "y")
    second_df = create_keyed_df(spark, {"a": 3, "b": 2, "c": 200}, "z")
    expected_df = left_df.join(first_df, "key", "left").join(second_df, "key", "left")
    assert_rows(
        skew_join(left_df, first_df, second_df, on="key", how="left"),
        rows_of(expected_df),
    )


@pytest.mark.parametrize(
    ("hot_side", "hot_key"), [("left", "hot"), ("left", None), ("right", "hot")]
)
def test_skew_join_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_side, hot_key
):
    uniform_counts = {str(i): 1 for i in range(4000)}
    skewed_df = create_keyed_df(spark, {**uniform_counts, hot_key: 2000}, "a")
    uniform_df = create_keyed_df(spark, {**uniform_counts, hot_key: 1}, "b")
    left_df, right_df = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert max_partition_fraction(left_df.join(right_df, "key", "left")) > 0.33
        assert (
            max_partition_fraction(skew_join(left_df, right_df, on="key", how="left"))
            < 0.1
        )


def test_skew_join_is_correct_after_shuffle_output_loss(spark, as_if_large):
    def randomise_row_order(batches):
        return (
            batch.sample(frac=1, random_state=random.SystemRandom().randrange(2**32))
            for batch in batches
        )

    left_df = create_keyed_df(spark, {"hot": 480, "cold": 20}, "a")
    # Simulate a shuffle read, where row order can change on every recomputation.
    nondeterministic_df = left_df.mapInPandas(randomise_row_order, left_df.schema)
    right_df = create_keyed_df(spark, {"hot": 2}, "b")
    spark_env = spark.sparkContext._jsc.sc().env()
    row_iterator = skew_join(
        nondeterministic_df, right_df, on="key", how="left"
    ).toLocalIterator()
    first_row = next(row_iterator)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(left_df.join(right_df, "key", "left"), [first_row, *row_iterator])


def test_skew_join_broadcasts_only_within_threshold(spark):
    left_df = spark.range(100_000)
    right_df = spark.range(10_000)
    assert "BroadcastHashJoin" in get_final_plan(skew_join(left_df, right_df, on="id"))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_final_plan(skew_join(left_df, right_df, on="id"))


def test_small_left_side_prefilters_large_right_side_with_semi_join(spark):
    left_df = spark.range(-1, 2)
    right_df = spark.range(100_000).withColumn("double", col("id") * 2)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = skew_join(left_df, right_df, on="id", how="left", unique=True)
        assert "LeftSemi, BuildRight" in get_final_plan(joined_df)
        assert_rows(joined_df, [(-1, None), (0, 0), (1, 2)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 19999) AS id")
    maybe_present, absent = map(
        set, map(rows_of, split_by_bloom_filter(df, spark.range(2000), "id"))
    )
    assert (
        set(zip(range(2000))) <= maybe_present
        and len(maybe_present) < 2000 + 18_000 / 25
    )
    assert (None,) in absent and len(maybe_present | absent) == len(
        maybe_present
    ) + len(absent) == 20_000


def test_lookup_widens_key_types_fans_out_and_drops_unmatched_rows(spark):
    fact_df = create_local_dataframe(
        spark,
        [("a", 1), ("b", 2), ("c", 2**32 + 1), ("d", None)],
        "id string, code bigint",
    )
    dimension_df = create_local_dataframe(
        spark,
        [(1, "one"), (2, "two"), (2, "deux"), (None, "header")],
        "id int, name string",
    )
    matched_rows = [("a", 1, "one"), ("b", 2, "two"), ("b", 2, "deux")]
    assert_rows(
        lookup(fact_df, "code", dimension_df, "id", {"label": "name"}), matched_rows
    )
    left_joined_df = lookup(
        fact_df, "code", dimension_df, "id", {"label": "name"}, how="left"
    )
    assert_rows(
        left_joined_df, [*matched_rows, ("c", 2**32 + 1, None), ("d", None, None)]
    )


def test_upsert_keeps_null_keys_and_duplicates_and_matches_columns_by_name(
    spark, at_any_size
):
    base_df = create_local_dataframe(
        spark,
        [(1, "old"), (1, "older"), (2, "kept"), (None, "anonymous")],
        "key int, value string",
    )
    delta_df = create_local_dataframe(
        spark,
        [("new", 1), ("new", 1), ("added", 3), ("nobody", None)],
        "value string, key int",
    )
    expected = [
        (2, "kept"),
        (None, "anonymous"),
        (1, "new"),
        (1, "new"),
        (3, "added"),
        (None, "nobody"),
    ]
    assert_rows(upsert(base_df, delta_df, "key"), expected)
    assert_rows(upsert(base_df, delta_df.limit(0), "key"), rows_of(base_df))


def test_upsert_by_rank_is_independent_of_delta_order(spark):
    def create_ranked_df(*rows):
        return create_local_dataframe(spark, rows, "key int, rank int")

    base_df = create_ranked_df((1, None), (2, None), (None, None))
    newer_df = create_ranked_df((1, 5), (None, 5))
    older_df = create_ranked_df((1, 4), (1, 5))
    for first_df, second_df in [(newer_df, older_df), (older_df, newer_df)]:
        merged_df = upsert_by_rank(
            upsert_by_rank(base_df, first_df, "key", "rank"), second_df, "key", "rank"
        )
        assert_rows(merged_df, [(1, 5), (1, 5), (2, None), (None, None), (None, 5)])


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(ValueError, match="key 'b' has 2 rows"):
        require_unique(create_keyed_df(spark, {"a": 1, "b": 2}, "value"), "key")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")
