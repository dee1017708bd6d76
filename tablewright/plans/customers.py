"""Plans for customer hierarchy resolution, revenue aggregation and data quality audits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.customers import audits, estimates, master, ownership
from tablewright.customers.prediction import suggest_segment_codes
from tablewright.customers.resolution import (
    refresh_resolved,
    resolve_into_table,
    resolve_profiles,
)
from tablewright.customers.segments import audit_segment_codes, get_segment_labels
from tablewright.customers.sources import CustomerSources
from tablewright.plans.staging import StagingWarehouse
from tablewright.runtime.scratch import freeing_scratch
from tablewright.sources.dataset import read_table
from tablewright.warehouse.catalog import Warehouse, save_new_table
from tablewright.warehouse.versions import VersionedTable

REFRESH_CUTOFF = datetime(2025, 4, 7, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 31, tzinfo=UTC)

_SOURCE_TABLES = ("business_profiles", "legal_entities", "named_accounts")


def customer_hierarchy_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every profile from the source catalog tables and save the result as a new table."""
    stage = StagingWarehouse(spark, data_dir)
    source_tables = map(stage.register, (*_SOURCE_TABLES, "hierarchy_details"))
    return resolve_into_table(
        spark, *source_tables, target=stage.warehouse.table_name("customer_hierarchy")
    )


def customer_hierarchy_blank_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every profile, falling back to the next source when a value is blank."""
    return resolve_profiles(
        _read_sources(spark, data_dir),
        get_segment_labels(_read_hierarchy_details(spark, data_dir)),
        skip_blanks=True,
    )


@freeing_scratch()
def customer_hierarchy_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Publish the hierarchy as of ``cutoff``, then incrementally refresh customers affected by later rows."""
    sources = _read_sources(spark, data_dir)
    labels = get_segment_labels(_read_hierarchy_details(spark, data_dir))
    table = VersionedTable(Warehouse.scratch(spark), "customer_hierarchy")
    table.publish(resolve_profiles(sources.loaded_before(cutoff), labels))
    return refresh_resolved(table, sources, labels, cutoff)


@freeing_scratch()
def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save one master record per customer."""
    master_records = master.build_master_records(
        _read_sources(spark, data_dir), _read_hierarchy_details(spark, data_dir)
    )
    return save_new_table(
        master_records, Warehouse.scratch(spark).table_name("customer_master")
    )


def parent_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and rank revenue by ultimate parent."""
    return master.revenue_by_parent(_read_sources(spark, data_dir))


def segment_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts and revenue by segment and country, with subtotals."""
    return master.revenue_by_segment_and_country(_read_sources(spark, data_dir))


def customer_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose profiles are duplicated by join fan-out during resolution."""
    return audits.audit_join_fanout(_read_sources(spark, data_dir))


def customer_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entity and account join keys with no matching profile."""
    return audits.find_orphan_keys(_read_sources(spark, data_dir))


def customer_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with conflicting attribute values across sources."""
    return audits.find_source_conflicts(_read_sources(spark, data_dir))


def customer_source_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source supplies the resolved value of each attribute."""
    return audits.audit_source_provenance(_read_sources(spark, data_dir))


def segment_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (segment code, label) pairs used to label profiles."""
    return get_segment_labels(_read_hierarchy_details(spark, data_dir))


def segment_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag segment codes that are unlabelled, ambiguous or unused."""
    sources = _read_sources(spark, data_dir)
    return audit_segment_codes(
        _read_hierarchy_details(spark, data_dir), sources.profiles, sources.accounts
    )


def entity_lineage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each entity's lineage into one row per ownership level."""
    return ownership.explode_lineage_levels(_read_entities(spark, data_dir))


def entity_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the ownership hierarchy to find each company's ultimate parent."""
    return ownership.find_ultimate_parents(_read_entities(spark, data_dir))


def entity_subtree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue over each company's ownership subtree."""
    return ownership.subtree_revenue(
        _read_entities(spark, data_dir), _read_profiles(spark, data_dir)
    )


def corporate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group DUNS numbers into corporate families (connected components of the ownership graph)."""
    return ownership.find_corporate_families(
        _read_profiles(spark, data_dir), _read_entities(spark, data_dir)
    )


def approx_segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and ultimate parent counts per preliminary segment."""
    return estimates.estimate_distinct_per_segment(_read_profiles(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue percentiles per preliminary segment."""
    return estimates.estimate_revenue_quantiles(_read_profiles(spark, data_dir))


def approx_heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: join key values that appear in at least 1% of profiles."""
    return estimates.find_heavy_hitters(_read_profiles(spark, data_dir))


def segment_code_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a segment code for every profile that has none or was loaded at or after ``cutoff``."""
    return suggest_segment_codes(_read_profiles(spark, data_dir), cutoff)


def _read_sources(spark: SparkSession, data_dir: str) -> CustomerSources:
    return CustomerSources(
        *(read_table(spark, data_dir, table) for table in _SOURCE_TABLES)
    )


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_profiles")


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legal_entities")


def _read_hierarchy_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hierarchy_details")
