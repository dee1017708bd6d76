"""Both models outperform a naive baseline on held-out rows and are free of data leakage."""

from collections import Counter
from statistics import fmean

from pyspark.sql.functions import col, when

from tablewright.customers.prediction import suggest_segment_codes
from tablewright.plans import customers, suite_reports
from tablewright.plans.suite_reports_sql import runs_sql
from tablewright.sources.dataset import read_table
from tablewright.suite.prediction import predict_failures
from tests.support import assert_rows, day, rows_of

CUTOFF = day(30)


def is_labelled(code):
    return bool(code and code.strip(" "))


def count_training_codes(dataset):
    return Counter(
        row[5]
        for row in dataset.rows("business_profiles")
        if is_labelled(row[5]) and row[6] < CUTOFF
    )


def get_all_runs(dataset):
    return dataset.select(runs_sql("(FROM suite_history UNION ALL FROM suite_results)"))


def test_every_non_training_profile_gets_a_code_seen_in_training(spark, data):
    predictions = rows_of(customers.segment_code_prediction(spark, data.path))
    expected = [
        (cust_id, kind, revenue, loaded_at, code)
        for cust_id, kind, _, _, revenue, code, loaded_at in data.rows(
            "business_profiles"
        )
        if not is_labelled(code) or loaded_at >= CUTOFF
    ]
    assert Counter(row[:5] for row in predictions) == Counter(expected)
    training_codes = count_training_codes(data)
    assert all(
        code in training_codes and 0 <= confidence <= 1
        for *_, code, confidence in predictions
    )


def test_segment_predictions_beat_majority_baseline_and_are_calibrated(
    spark, sample_data
):
    held_out = [
        row[4:]
        for row in rows_of(customers.segment_code_prediction(spark, sample_data.path))
    ]
    held_out = [row for row in held_out if is_labelled(row[0])]
    ((majority_code, _),) = count_training_codes(sample_data).most_common(1)
    accuracy = fmean(code == predicted for code, predicted, _ in held_out)
    assert accuracy >= fmean(code == majority_code for code, _, _ in held_out) + 0.4
    assert abs(fmean(confidence for _, _, confidence in held_out) - accuracy) < 0.1


def test_segment_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, awkward_data
):
    profiles_df = read_table(spark, awkward_data.path, "business_profiles")
    masked_df = profiles_df.withColumn(
        "pre_seg_cd", when(col("loaded_at") < CUTOFF, col("pre_seg_cd"))
    ).repartition(3)
    expected, actual = (
        rows_of(suggest_segment_codes(df, CUTOFF).drop("pre_seg_cd"))
        for df in (profiles_df, masked_df)
    )
    assert Counter(expected) == Counter(actual)


def test_segment_predictions_are_null_without_training_data(spark, awkward_data):
    profiles_df = read_table(spark, awkward_data.path, "business_profiles")
    predictions_df = suggest_segment_codes(profiles_df, day(0)).select(
        "predicted_code", "confidence"
    )
    assert_rows(predictions_df, [(None, None)] * profiles_df.count())


def test_every_held_out_run_gets_a_failure_probability(spark, data):
    predictions = rows_of(suite_reports.suite_failure_prediction(spark, data.path))
    assert Counter(row[:3] for row in predictions) == Counter(
        run for run in get_all_runs(data) if run[1] >= CUTOFF
    )
    assert all(0 < probability < 1 for *_, probability in predictions)


def test_failure_predictions_beat_base_rate(spark, sample_data):
    base_rate = fmean(
        failed for _, run_time, failed in get_all_runs(sample_data) if run_time < CUTOFF
    )
    predictions = rows_of(
        suite_reports.suite_failure_prediction(spark, sample_data.path)
    )
    brier_score = fmean(
        (probability - failed) ** 2 for _, _, failed, probability in predictions
    )
    assert brier_score <= 0.7 * fmean(
        (base_rate - failed) ** 2 for _, _, failed, _ in predictions
    )


def test_failure_predictions_do_not_leak_current_or_future_outcomes(
    spark, awkward_data
):
    history_df = read_table(spark, awkward_data.path, "suite_history")
    mask_from = day(31)
    masked_df = history_df.withColumn(
        "test_result", when(col("run_time") < mask_from, col("test_result"))
    )
    expected_df, actual_df = (
        predict_failures(df, CUTOFF).where(col("run_time") <= mask_from).drop("failed")
        for df in (history_df, masked_df)
    )
    assert_rows(actual_df, rows_of(expected_df))
