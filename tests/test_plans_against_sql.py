"""Every plan with a DuckDB reference query returns the same rows as that query."""

import pytest

from tablewright.customers.resolution import refresh_resolved, resolve_profiles
from tablewright.customers.segments import get_segment_labels
from tablewright.customers.sources import CustomerSources
from tablewright.plans import (
    customers,
    customers_sql,
)
from tablewright.sources.dataset import read_table
from tablewright.warehouse.versions import VersionedTable
from tests.support import assert_matches_sql


def test_refresh_is_idempotent(spark, warehouse, awkward_data):
    table_names = (
        "business_profiles",
        "legal_entities",
        "named_accounts",
        "hierarchy_details",
    )
    *source_dfs, details_df = (
        read_table(spark, awkward_data.path, name) for name in table_names
    )
    sources = CustomerSources(*source_dfs)
    labels = get_segment_labels(details_df)
    table = VersionedTable(warehouse, "resolved")
    table.publish(
        resolve_profiles(sources.loaded_before(customers.REFRESH_CUTOFF), labels)
    )
    for _ in range(2):
        refreshed_df = refresh_resolved(
            table, sources, labels, customers.REFRESH_CUTOFF
        )
    assert_matches_sql(
        refreshed_df, awkward_data, customers_sql.CUSTOMER_HIERARCHY_REFRESH
    )
