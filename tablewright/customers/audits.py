"""Audits for issues hidden by source priority: join fan-out, orphan keys, conflicts and blanks that mask values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    ltrim,
    trim,
    when,
)

from tablewright.customers.sources import (
    ATTRIBUTE_SOURCES,
    KEY,
    SOURCE_PRIORITY,
    CustomerSources,
    is_from_source,
    to_money,
)
from tablewright.functions.nulls import all_not_null
from tablewright.functions.text import is_blank, non_blank
from tablewright.operators.joins import skew_join
from tablewright.runtime.scratch import materialize_if_needed


def audit_join_fanout(sources: CustomerSources) -> DataFrame:
    """Return customers whose profiles fan out on duplicate entity or account keys, with the overcounted revenue."""
    fanout = _fanout_factor("entity") * _fanout_factor("account")
    customers = _aggregate_by_customer(
        sources, F.sum("rev_profile").alias("revenue")
    ).where(all_not_null(KEY))
    return customers.where((col("profile_rows") > 0) & (fanout > 1)).select(
        KEY,
        "profile_rows",
        "entity_rows",
        "account_rows",
        (col("profile_rows") * fanout).alias("resolved_rows"),
        to_money(col("revenue") * (fanout - 1)).alias("excess_revenue"),
    )


def find_orphan_keys(sources: CustomerSources) -> DataFrame:
    """Return entity and account keys with no profile, and a ``cust_id`` differing only in padding or leading zeros."""
    normalized_key = ltrim(trim(KEY), lit("0"))
    keys = materialize_if_needed(
        _aggregate_by_customer(sources).where(all_not_null(KEY))
    ).withColumn("bare_key", normalized_key)
    has_profile = col("profile_rows") > 0
    near_matches = (
        keys.where(has_profile & (col("bare_key") != ""))
        .groupBy("bare_key")
        .agg(F.min(KEY).alias("near_cust_id"))
    )
    source_counts = expr(
        "stack(2, 'entity', entity_rows, 'account', account_rows)"
    ).alias("source_name", "row_count")
    return (
        skew_join(
            materialize_if_needed(keys.where(~has_profile)),
            near_matches,
            on="bare_key",
            how="left",
            unique=True,
        )
        .select(KEY, "near_cust_id", source_counts)
        .where(col("row_count") > 0)
        .select(
            "source_name", col(KEY).alias("source_key"), "row_count", "near_cust_id"
        )
    )


def find_source_conflicts(sources: CustomerSources) -> DataFrame:
    """Return the customers and attributes for which two sources have different non-blank values."""
    candidate_values = (
        sources.stacked()
        .where(all_not_null(KEY))
        .unpivot(
            [KEY, "source_name"], list(ATTRIBUTE_SOURCES), "attribute_name", "value"
        )
        .where(col("value").isNotNull() | is_from_source("profile"))
        .groupBy(KEY, "attribute_name", non_blank(col("value")).alias("value"))
        .agg(
            *(
                bool_or(is_from_source(source)).alias(source)
                for source in SOURCE_PRIORITY
            )
        )
    )
    min_values = {
        f"{name}_value": F.min(when(col(name), col("value")))
        for name in reversed(SOURCE_PRIORITY)
    }
    source_count = sum(col(name).isNotNull().cast("int") for name in min_values)
    return (
        candidate_values.groupBy(KEY, "attribute_name")
        .agg(
            count("value").alias("value_count"),
            *(min_value.alias(name) for name, min_value in min_values.items()),
            bool_or("profile").alias("has_profile"),
        )
        .where(col("has_profile") & (source_count > 1) & (col("value_count") > 1))
        .drop("has_profile")
    )


def audit_source_provenance(sources: CustomerSources) -> DataFrame:
    """Count resolved rows per attribute and winning source, including blanks and blanks that mask a usable value.

    A customer's resolved rows are the Cartesian product of its source rows, so the counts are
    computed by multiplication without running the join.
    """
    count_exprs = [
        count_if(is_from_source(source) & condition).alias(
            f"{source}_{attribute}_{kind}"
        )
        for attribute, ranked_sources in ATTRIBUTE_SOURCES.items()
        for source in ranked_sources
        for kind, condition in (
            ("blank", is_blank(col(attribute))),
            ("usable", ~is_blank(col(attribute))),
        )
    ]
    customers = _aggregate_by_customer(sources, *count_exprs).where(
        col("profile_rows") > 0
    )
    customers = customers.withColumns(
        {f"{source}_rows": _fanout_factor(source) for source in SOURCE_PRIORITY}
    )
    count_structs = [
        struct
        for attribute in ATTRIBUTE_SOURCES
        for struct in _provenance_counts(attribute)
    ]
    totals = customers.agg(array(*count_structs).alias("outcomes"))
    return totals.select(inline("outcomes")).where(col("row_count") > 0)


def _provenance_counts(attribute: str) -> list[Column]:
    """Build a struct of aggregate counts for each of the attribute's sources, plus one for unresolved rows."""
    ranked_sources = ATTRIBUTE_SOURCES[attribute]
    row_counts = {source: col(f"{source}_rows") for source in SOURCE_PRIORITY}
    blank_counts = {
        source: col(f"{source}_{attribute}_blank") for source in ranked_sources
    }
    usable_counts = {
        source: col(f"{source}_{attribute}_usable") for source in ranked_sources
    }

    def sum_counts(
        source: str, row_count: Column, blank_count: Column, blocked_count: Column
    ) -> Column:
        return F.struct(
            lit(attribute).alias("attribute_name"),
            lit(source).alias("source_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(blank_count).alias("blank_count"),
            F.sum(blocked_count).alias("blocked_count"),
        )

    structs = []
    unresolved = math.prod(
        (
            row_counts[source]
            for source in SOURCE_PRIORITY
            if source not in ranked_sources
        ),
        start=lit(1),
    )
    for rank, source in enumerate(ranked_sources, start=1):
        fanout = math.prod(row_counts[fallback] for fallback in ranked_sources[rank:])
        unusable_fanout = math.prod(
            row_counts[fallback] - usable_counts[fallback]
            for fallback in ranked_sources[rank:]
        )
        blanks = unresolved * blank_counts[source]
        resolved = unresolved * (blank_counts[source] + usable_counts[source])
        structs.append(
            sum_counts(
                source,
                resolved * fanout,
                blanks * fanout,
                blanks * (fanout - unusable_fanout),
            )
        )
        unresolved = unresolved * (
            row_counts[source] - blank_counts[source] - usable_counts[source]
        )
    return [*structs, sum_counts("none", unresolved, lit(0), lit(0))]


def _aggregate_by_customer(sources: CustomerSources, *agg_exprs: Column) -> DataFrame:
    counts = [
        count_if(is_from_source(source)).alias(f"{source}_rows")
        for source in SOURCE_PRIORITY
    ]
    return sources.stacked().groupBy(KEY).agg(*counts, *agg_exprs)


def _fanout_factor(source: str) -> Column:
    """Return the row count per profile after a left join to ``source``; an unmatched profile still yields one row."""
    return greatest(col(f"{source}_rows"), lit(1))
