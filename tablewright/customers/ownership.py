"""Ownership hierarchies: lineages, ultimate parents, subtree revenue and corporate families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    lit,
    posexplode_outer,
    try_element_at,
    zeroifnull,
)

from tablewright.customers.sources import to_money
from tablewright.functions.text import (
    extract_digit_runs,
    extract_first_digits,
    is_blank,
    non_blank,
)
from tablewright.operators.components import connected_components
from tablewright.operators.forest import find_roots, subtree_totals


def explode_lineage_levels(entities: DataFrame) -> DataFrame:
    """Explode each entity's distinct lineages into one row per DUNS number, with the root at level 0."""
    owners = extract_digit_runs(col("duns_lineage"))
    lineages = (
        entities.select("le_id", "duns_lineage").distinct().withColumn("owners", owners)
    )
    return lineages.withColumn("level_count", zeroifnull(array_size("owners"))).select(
        "le_id",
        "duns_lineage",
        posexplode_outer("owners").alias("level_no", "level_duns"),
        "level_count",
    )


def find_direct_parents(entities: DataFrame) -> DataFrame:
    """Return each DUNS number as ``node`` with its ``parent``, the last number in its lineage other than its own.

    If a node's rows have different parents, the minimum is used.
    """
    ancestors = array_remove(extract_digit_runs(col("duns_lineage")), col("duns"))
    return (
        entities.where(~is_blank(col("duns")))
        .select(
            col("duns").alias("node"),
            try_element_at(ancestors, lit(-1)).alias("parent"),
        )
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )


def find_ultimate_parents(entities: DataFrame) -> DataFrame:
    """Find each company's ultimate parent via direct parent links, since stored lineages may be truncated or stale."""
    return find_roots(find_direct_parents(entities)).select(
        col("node").alias("duns"),
        col("parent").alias("parent_duns"),
        col("root").alias("top_duns"),
        col("depth").cast("int"),
        col("root").isNull().alias("is_circular"),
    )


def subtree_revenue(entities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each company's own revenue, plus the size and revenue of its subtree (itself and all descendants)."""
    own_revenue = profiles.groupBy(col("hq_duns").alias("node")).agg(
        F.sum("rev_profile").alias("revenue")
    )
    companies = find_direct_parents(entities).join(own_revenue, "node", "left")
    companies = companies.withColumns(
        {"revenue": to_money(col("revenue")), "members": lit(1)}
    )
    return subtree_totals(companies, ["members", "revenue"]).select(
        col("node").alias("duns"),
        col("revenue").alias("own_revenue"),
        col("total_members").alias("group_size"),
        to_money(col("total_revenue")).alias("group_revenue"),
    )


def find_corporate_families(profiles: DataFrame, entities: DataFrame) -> DataFrame:
    """Find the connected components of the ownership graph, each identified by its minimum DUNS number."""
    raw_edges = profiles.select("hq_duns", "gu_duns").union(
        entities.select("duns", extract_first_digits(col("duns_lineage")))
    )
    edges = raw_edges.select(non_blank(col("hq_duns")), non_blank(col("gu_duns")))
    return connected_components(edges).toDF("duns", "family_id", "family_size")
