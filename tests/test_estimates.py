"""Tests that estimates and samples stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from tablewright.customers.estimates import (
    JOIN_KEYS,
    PERCENTILES,
    estimate_distinct_per_segment,
    find_heavy_hitters,
)
from tablewright.operators.sampling import sample_per_group
from tablewright.plans import customers, student_feed
from tablewright.runtime.session import create_local_dataframe, using_settings
from tablewright.sources.dataset import read_table
from tablewright.students.table_checks import estimate_overlap
from tests.support import assert_rows, get_final_plan, rows_of


def close_to(exact, scale=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (exact if scale is None else scale)))


def test_approx_distinct_customers_and_parents_within_tolerance(spark, data):
    exact = data.select(
        "SELECT grouping(pre_seg_cd) = 1, pre_seg_cd, count(*), count(DISTINCT cust_id), count(DISTINCT gu_duns) "
        "FROM business_profiles GROUP BY ROLLUP (pre_seg_cd)"
    )
    estimates = rows_of(customers.approx_segment_customers(spark, data.path))
    assert len(estimates) == len(exact)
    assert {row[:2]: row[2:] for row in estimates} == {
        row[:2]: (row[2], *map(close_to, row[3:])) for row in exact
    }


def test_approx_distinct_counts_above_sketch_capacity(spark):
    profiles_df = spark.range(400_000).selectExpr(
        "string(id) AS cust_id", "'' AS gu_duns", "id < 100000 AS pre_seg_cd"
    )
    estimates = {
        row[1]: row[3:] for row in rows_of(estimate_distinct_per_segment(profiles_df))
    }
    assert estimates == {
        True: (close_to(100_000), 1),
        False: (close_to(300_000), 1),
        None: (close_to(400_000), 1),
    }


def test_approx_revenue_quantiles_within_rank_error(spark, data):
    revenues_by_segment = dict(
        data.select(
            "SELECT pre_seg_cd, list(rev_profile ORDER BY rev_profile) FROM business_profiles "
            "WHERE rev_profile IS NOT NULL GROUP BY 1"
        )
    )
    estimates = rows_of(customers.approx_revenue_quantiles(spark, data.path))
    assert Counter(row[:2] for row in estimates) == Counter(
        (segment, len(revenues)) for segment, revenues in revenues_by_segment.items()
    )
    for segment, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(PERCENTILES.values(), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(revenues_by_segment[segment], start=1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_heavy_hitter_join_keys_match_exact_counts(spark, data):
    total_rows = len(data.rows("business_profiles"))
    expected = [
        (join_key, value, count, total_rows)
        for join_key in JOIN_KEYS
        for value, count in data.select(
            f"SELECT {join_key}, count({join_key}) FROM business_profiles GROUP BY 1"
        )
        if 100 * count >= total_rows
    ]
    assert_rows(customers.approx_heavy_join_keys(spark, data.path), expected)


def test_finds_heavy_hitter_at_threshold_among_rare_keys(spark):
    df = spark.range(0, 70_000, numPartitions=7).selectExpr(
        "if(id % 100 = 0, -1, id) AS key"
    )
    assert_rows(find_heavy_hitters(df, ["key"]), [("key", "-1", 700, 70_000)])


def test_approx_delta_overlap_within_tolerance(spark, data):
    exact = data.select(
        "SELECT batch_no, count(*), count(DISTINCT st_id), "
        "count(DISTINCT st_id) FILTER (st_id IN (SELECT st_id FROM students)) "
        "FROM student_changes GROUP BY 1 ORDER BY 1"
    )
    estimates = sorted(rows_of(student_feed.approx_delta_overlap(spark, data.path)))
    assert estimates == [
        (
            batch_no,
            num_rows,
            close_to(num_ids),
            close_to(num_existing, num_ids),
            close_to(num_ids - num_existing, num_ids),
        )
        for batch_no, num_rows, num_ids, num_existing in exact
    ]
    assert all(
        num_ids == num_existing + num_new
        for _, _, num_ids, num_existing, num_new in estimates
    )


def test_approx_delta_overlap_above_sketch_capacity(spark, at_any_size):
    changes_df = spark.range(100_000).selectExpr("1 AS batch_no", "string(id) AS st_id")
    students_df = spark.range(70_000, 500_000).selectExpr("string(id) AS st_id")
    expected = [close_to(exact, 100_000) for exact in (100_000, 30_000, 70_000)]
    assert rows_of(estimate_overlap(changes_df, students_df)) == [
        (1, 100_000, *expected)
    ]


def test_review_sample_draws_existing_rows_from_every_department(spark, data):
    students = data.rows("students")
    sample = rows_of(student_feed.student_review_sample(spark, data.path))
    department_sizes = Counter(department for _, _, department in students)
    expected_ranks = [
        (department, rank, size)
        for department, size in department_sizes.items()
        for rank in range(1, min(size, 20) + 1)
    ]
    assert Counter(
        (department, rank, size) for department, rank, _, _, size in sample
    ) == Counter(expected_ranks)
    assert Counter(
        (st_id, name, department) for department, _, st_id, name, _ in sample
    ) <= Counter(students)


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_data):
    students_df = read_table(spark, awkward_data.path, "students")
    sample_df = sample_per_group(students_df, "department_name", 5, seed=1)
    assert "row_number(), 5, Partial" in get_final_plan(sample_df)
    repartitioned_df = students_df.repartition(3).sortWithinPartitions(desc("name"))
    with using_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert_rows(
            sample_per_group(repartitioned_df, "department_name", 5, seed=1),
            rows_of(sample_df),
        )
    assert set(
        rows_of(sample_per_group(students_df, "department_name", 5, seed=2))
    ) != set(rows_of(sample_df))


def test_duplicate_rows_are_sampled_uniformly(spark):
    value_counts = {"many": 7, "two": 2, None: 1}
    num_groups = 3000
    rows = [
        (group, value)
        for group in range(num_groups)
        for value, count in value_counts.items()
        for _ in range(count)
    ]
    inclusion_rates = defaultdict(int)
    for _, value, *_ in rows_of(
        sample_per_group(
            create_local_dataframe(spark, rows, "grp int, value string"),
            "grp",
            3,
            seed=0,
        )
    ):
        inclusion_rates[value] += 1 / num_groups / value_counts[value]
    assert inclusion_rates == dict.fromkeys(value_counts, pytest.approx(0.3, abs=0.03))
