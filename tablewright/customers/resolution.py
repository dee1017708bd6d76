"""Resolve each profile's headquarters, ultimate parent and segment by source priority."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tablewright.customers.segments import CODE, LABEL, get_segment_labels
from tablewright.customers.sources import ATTRIBUTE_SOURCES, KEY, CustomerSources
from tablewright.functions.text import non_blank
from tablewright.operators.joins import skew_join
from tablewright.runtime.scratch import freeing_scratch, materialize_if_needed
from tablewright.warehouse.catalog import require_new_table, save_new_table
from tablewright.warehouse.versions import VersionedTable

RESOLVED_COLUMNS = [
    KEY,
    "cust_id_type",
    "hq_duns",
    "gu_duns",
    "rev_profile",
    CODE,
    LABEL,
]


def resolve_profiles(
    sources: CustomerSources,
    labels: DataFrame,
    skip_blanks: bool = False,
    keep_loaded_at: bool = False,
) -> DataFrame:
    """Coalesce each attribute across its sources in priority order and join the segment label.

    All profiles are kept. A profile matching several entities, accounts or labels yields one row per combination.

    :param labels: output of ``get_segment_labels``.
    :param skip_blanks: treat blank values and lineages without digits as missing, falling back to the
        next source. By default they count as values.
    """
    return make_profile_resolver(sources, labels, skip_blanks, keep_loaded_at)(
        sources.profiles
    )


def make_profile_resolver(
    sources: CustomerSources,
    labels: DataFrame,
    skip_blanks: bool = False,
    keep_loaded_at: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return ``resolve_profiles`` as a function of the profiles. Other sources are scanned for hot keys only once."""
    extra_columns = ["loaded_at"] if keep_loaded_at else []
    profile_columns = ["cust_id_type", "rev_profile", *extra_columns]

    def select_candidates(
        source_dfs: dict[str, DataFrame], source: str, *passthrough: str
    ) -> DataFrame:
        attributes = [
            name
            for name, ranked_sources in ATTRIBUTE_SOURCES.items()
            if source in ranked_sources
        ]
        return source_dfs[source].select(
            KEY,
            *passthrough,
            *(col(name).alias(f"{source}_{name}") for name in attributes),
        )

    def coalesce_sources(attribute: str) -> Column:
        values = [
            col(f"{source}_{attribute}") for source in ATTRIBUTE_SOURCES[attribute]
        ]
        return coalesce(*(map(non_blank, values) if skip_blanks else values))

    base_dfs = sources.offers()
    lookup_dfs = select_candidates(base_dfs, "entity"), select_candidates(
        base_dfs, "account"
    )

    def resolve(profiles: DataFrame) -> DataFrame:
        source_dfs = (
            base_dfs
            if profiles is sources.profiles
            else replace(sources, profiles=profiles).offers()
        )
        joined_df = skew_join(
            select_candidates(source_dfs, "profile", *profile_columns),
            *lookup_dfs,
            on=KEY,
            how="left",
        )
        resolved_df = joined_df.select(
            KEY,
            *profile_columns,
            *(coalesce_sources(name).alias(name) for name in ATTRIBUTE_SOURCES),
        )
        labelled_df = skew_join(
            resolved_df, labels, on=CODE, how="left", keys_like=source_dfs["profile"]
        )
        return labelled_df.select(*RESOLVED_COLUMNS, *extra_columns)

    return resolve


@freeing_scratch()
def resolve_into_table(
    spark: SparkSession,
    profiles: str,
    entities: str,
    accounts: str,
    details: str,
    target: str,
) -> DataFrame:
    """Resolve the named source tables into ``target``, which must not exist yet."""
    require_new_table(spark, target)
    sources = CustomerSources(
        spark.table(profiles), spark.table(entities), spark.table(accounts)
    )
    return save_new_table(
        resolve_profiles(sources, get_segment_labels(spark.table(details))), target
    )


@freeing_scratch()
def refresh_resolved(
    table: VersionedTable, sources: CustomerSources, labels: DataFrame, since: datetime
) -> DataFrame:
    """Publish a new version, re-resolving only customers with source rows loaded at or after ``since``.

    Their rows are flagged as ``refreshed``. Profiles with a null id are treated as one customer.
    """
    # Wrap the key in a struct to make the joins null-safe.
    join_key = struct(KEY).alias("customer")
    changed_keys = materialize_if_needed(
        sources.stacked()
        .where(col("loaded_at") >= lit(since))
        .select(join_key)
        .distinct()
    )
    profiles = skew_join(
        sources.profiles.select("*", join_key),
        changed_keys,
        on="customer",
        how="left_semi",
        unique=True,
    )
    existing_df = table.read().select(*RESOLVED_COLUMNS, join_key)
    unchanged_df = skew_join(
        existing_df, changed_keys, on="customer", how="left_anti", unique=True
    )
    refreshed_df = resolve_profiles(
        replace(sources, profiles=materialize_if_needed(profiles.drop("customer"))),
        labels,
    )
    return table.publish(
        unchanged_df.drop("customer")
        .withColumn("refreshed", lit(False))
        .union(refreshed_df.withColumn("refreshed", lit(True)))
    )
