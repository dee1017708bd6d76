"""The three prioritized customer data sources, mapped to a common schema."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from tablewright.functions.nulls import all_not_null
from tablewright.functions.text import extract_first_digits
from tablewright.operators.stack import union_all

KEY = "cust_id"

# Highest priority first: account manager data, then the company register, then the revenue profile.
SOURCE_PRIORITY = ("account", "entity", "profile")

# The sources that provide each attribute, in priority order.
ATTRIBUTE_SOURCES = {
    "hq_duns": ("entity", "profile"),
    "gu_duns": ("account", "entity", "profile"),
    "segment_code": ("account", "profile"),
}


@dataclass(frozen=True)
class CustomerSources:
    """Source DataFrames for revenue profiles, the company register and named accounts."""

    profiles: DataFrame
    entities: DataFrame
    accounts: DataFrame

    def offers(self) -> dict[str, DataFrame]:
        """Return each source keyed by ``cust_id``, with its columns renamed to the target attributes."""
        entities = self.entities.where(all_not_null("le_id")).select(
            col("le_id").cast("string").alias(KEY),
            col("duns").alias("hq_duns"),
            extract_first_digits(col("duns_lineage")).alias("gu_duns"),
            col("entity_country").alias("country"),
            "loaded_at",
        )
        accounts = self.accounts.where(all_not_null("naspl")).selectExpr(
            f"naspl AS {KEY}",
            "gu_duns_number AS gu_duns",
            "cus_seg AS segment_code",
            "loaded_at",
        )
        profiles = self.profiles.selectExpr(
            KEY,
            "cust_id_type",
            "hq_duns",
            "gu_duns",
            "pre_seg_cd AS segment_code",
            "rev_profile",
            "loaded_at",
        )
        return {"account": accounts, "entity": entities, "profile": profiles}

    def stacked(self) -> DataFrame:
        """Union all sources into one DataFrame, tagging each row with ``source_name``.

        Grouping the result by ``cust_id`` combines the sources in one shuffle with partial aggregation.
        Joins would fan out on duplicate keys and send all rows of a skewed customer to one task.
        """
        tagged_dfs = (
            df.withColumn("source_name", lit(name))
            for name, df in self.offers().items()
        )
        return union_all(tagged_dfs, by_name=True)

    def loaded_before(self, cutoff: datetime) -> "CustomerSources":
        """Return the sources filtered to rows loaded before ``cutoff``."""
        before_cutoff = col("loaded_at") < lit(cutoff)
        return CustomerSources(
            self.profiles.where(before_cutoff),
            self.entities.where(before_cutoff),
            self.accounts.where(before_cutoff),
        )


def is_from_source(source_name: str) -> Column:
    """Check whether a row of the unioned DataFrame comes from the given source."""
    return col("source_name") == source_name


def to_money(amount: Column) -> Column:
    """Cast a revenue total to the reporting decimal type, replacing null with 0."""
    return zeroifnull(amount).cast("decimal(24, 2)")
