"""Customer master records and the revenue reports that use them to avoid double-counting profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    unix_micros,
)

from tablewright.customers.segments import CODE, LABEL, get_most_frequent_labels
from tablewright.customers.sources import (
    ATTRIBUTE_SOURCES,
    KEY,
    SOURCE_PRIORITY,
    CustomerSources,
    is_from_source,
    to_money,
)
from tablewright.functions.nulls import all_not_null
from tablewright.functions.ordering import first_value_by
from tablewright.functions.text import non_blank
from tablewright.operators.joins import skew_join
from tablewright.operators.ordered import rank_descending
from tablewright.runtime.scratch import materialize


def consolidate(sources: CustomerSources, *attributes: str) -> DataFrame:
    """Return one row per customer that has a profile, with the given attributes, ``profile_rows`` and ``revenue``.

    Each attribute takes the latest non-blank value from the highest-priority source that has one.
    """
    source_rank = array_position(lit(list(SOURCE_PRIORITY)), col("source_name"))
    loaded_at_desc = -unix_micros("loaded_at")
    return (
        sources.stacked()
        .where(all_not_null(KEY))
        .groupBy(KEY)
        .agg(
            *(
                first_value_by(non_blank(col(name)), source_rank, loaded_at_desc).alias(
                    name
                )
                for name in attributes
            ),
            count_if(is_from_source("profile")).alias("profile_rows"),
            to_money(F.sum("rev_profile")).alias("revenue"),
        )
        .where(col("profile_rows") > 0)
    )


def build_master_records(sources: CustomerSources, details: DataFrame) -> DataFrame:
    """Build each customer's master record, including the most frequent label for its segment."""
    customers = consolidate(sources, *ATTRIBUTE_SOURCES)
    profiles = sources.offers()["profile"]
    labelled_df = skew_join(
        customers,
        get_most_frequent_labels(details),
        on=CODE,
        how="left",
        unique=True,
        keys_like=profiles,
    )
    return labelled_df.select(KEY, *ATTRIBUTE_SOURCES, LABEL, "profile_rows", "revenue")


def revenue_by_parent(sources: CustomerSources) -> DataFrame:
    """Aggregate customers, profiles and revenue per ultimate parent, ranked by revenue; ties share a rank."""
    parent_totals = (
        consolidate(sources, "gu_duns")
        .where(all_not_null("gu_duns"))
        .groupBy("gu_duns")
        .agg(
            count("*").alias("customer_count"),
            F.sum("profile_rows").alias("profile_rows"),
            _total_revenue(),
        )
    )
    return rank_descending(materialize(parent_totals), "revenue", "revenue_rank")


def revenue_by_segment_and_country(sources: CustomerSources) -> DataFrame:
    """Aggregate customers and revenue by segment and country, with subtotals for each and a grand total."""
    grouping_levels = lit(["segment_country", "segment", "country", "all"])
    customers = consolidate(sources, CODE, "country")
    # Pre-aggregate because the cube expands each input row into four grouping sets.
    base_totals = customers.groupBy(CODE, "country").agg(
        count("*").alias("customers"), _total_revenue()
    )
    totals = base_totals.cube(CODE, "country").agg(
        get(grouping_levels, grouping_id().cast("int")).alias("total_level"),
        F.sum("customers").alias("customer_count"),
        _total_revenue(),
    )
    return totals.select("total_level", CODE, "country", "customer_count", "revenue")


def _total_revenue() -> Column:
    return to_money(F.sum("revenue")).alias("revenue")
