"""Physical plans keep the properties required to run at scale."""

import re

import pytest

from tablewright.plans import (
    customers,
    student_feed,
    student_loads,
    student_versions,
    suite_reports,
)


def get_physical_plan(spark, dataset, plan):
    query_execution = plan(spark, dataset.path)._jdf.queryExecution()
    return spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")


@pytest.mark.parametrize(
    "plan",
    [
        customers.customer_hierarchy_blank_fallback,
        customers.customer_source_conflicts,
        customers.parent_revenue_rollup,
        customers.segment_code_prediction,
        student_feed.student_review_sample,
        student_loads.student_export_reconciliation,
        student_loads.student_xml_drift_check,
        student_loads.student_xml_schema_inference,
        student_versions.department_headcount_by_version,
        suite_reports.suite_daily_pass_rate,
    ],
)
def test_no_cross_join_single_partition_or_python_udf(spark, sample_data, plan):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        get_physical_plan(spark, sample_data, plan),
    )


def test_each_xml_record_is_parsed_once(spark, sample_data):
    assert (
        get_physical_plan(
            spark, sample_data, student_loads.student_export_reconciliation
        ).count("from_xml(")
        == 1
    )


def test_combines_three_sources_with_one_shuffle_and_no_join(spark, sample_data):
    plan = get_physical_plan(spark, sample_data, customers.customer_join_fanout)
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, sample_data):
    plan = get_physical_plan(spark, sample_data, student_feed.department_transfers)
    assert "IsNotNull(st_id), IsNotNull(changed_at)" in plan
    assert "courses" not in plan and "contact" not in plan
