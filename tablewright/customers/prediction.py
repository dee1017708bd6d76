"""Segment code prediction for new or unlabelled profiles.

Profiles with the same customer, headquarters, parent, or type and revenue bucket tend to share a
code. Each feature votes for the most frequent code among training rows with the same value, and
the highest-confidence vote wins. The model is count-based, so it trains in two aggregations
and is deterministic.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    log10,
    min_by,
    signum,
    struct,
    try_divide,
    zeroifnull,
)

from tablewright.functions.nulls import all_not_null
from tablewright.functions.text import is_blank, non_blank
from tablewright.operators.joins import skew_join
from tablewright.runtime.scratch import materialize

_BANDS_PER_DECADE = 5

# Constant feature shared by all rows; provides the fallback when no other feature matches.
_OVERALL = "overall"


def _feature_columns() -> dict[str, Column]:
    """Return a string expression for each feature, null where the feature is missing."""
    revenue = col("rev_profile")
    revenue_bucket = floor(
        signum(revenue) * log10(F.abs(revenue) + 1) * _BANDS_PER_DECADE
    )
    return {
        "customer": non_blank(col("cust_id")),
        "headquarters": non_blank(col("hq_duns")),
        "parent": non_blank(col("gu_duns")),
        "type_and_revenue": concat_ws(
            ":", coalesce(revenue_bucket.cast("string"), lit("")), "cust_id_type"
        ),
    }


@dataclass(frozen=True)
class SegmentModel:
    """Holds the most frequent code per feature value and overall, and each feature's pairwise agreement rate."""

    leaders: DataFrame
    agreement: dict[str, float]
    overall_code: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "SegmentModel":
        """Fit the model on profiles with a populated ``pre_seg_cd``."""
        features = {**_feature_columns(), _OVERALL: lit("")}
        row_count = col("count")
        top_codes = materialize(
            train_df.select(
                col("pre_seg_cd").alias("code"),
                *(value.alias(name) for name, value in features.items()),
            )
            .unpivot("code", list(features), "trait", "value")
            .where(all_not_null("value"))
            .groupBy("trait", "value", "code")
            .count()
            .groupBy("trait", "value")
            .agg(
                min_by("code", struct(-row_count, "code")).alias("code"),
                F.max(row_count).alias("votes"),
                F.sum(row_count).alias("rows"),
                F.sum(row_count * (row_count - 1.0)).alias("agreeing_pairs"),
            )
        )
        # Cast to decimal so the sum does not depend on row order.
        pair_rate = try_divide(
            "agreeing_pairs", col("rows") * (col("rows") - 1.0)
        ).cast("decimal(7, 6)")
        agreement = ((zeroifnull(F.sum(pair_rate)) + 1) / (count(pair_rate) + 2)).cast(
            "double"
        )
        feature_stats = (
            top_codes.groupBy("trait").agg(agreement, F.min("code")).collect()
        )
        overall_code = next(
            (code for feature, _, code in feature_stats if feature == _OVERALL), None
        )
        return cls(
            top_codes,
            {feature: rate for feature, rate, _ in feature_stats},
            overall_code,
        )

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add ``predicted_code`` and ``confidence``; both are null only if the training set was empty."""
        scored_df = profiles
        features = _feature_columns()
        for feature, value in features.items():
            # A value's first row trivially agrees with itself, so replace its vote with the feature's agreement rate.
            confidence = (col("votes") - 1 + self.agreement.get(feature, 0.0)) / col(
                "rows"
            )
            votes = self.leaders.where(col("trait") == feature).select(
                "value",
                struct(confidence.alias("confidence"), "code").alias(f"{feature}_vote"),
            )
            join_keys = profiles.select(value.alias("value"))
            scored_df = scored_df.withColumn("value", value)
            scored_df = skew_join(
                scored_df,
                votes,
                on="value",
                how="left",
                unique=True,
                keys_like=join_keys,
            )
        fallback_vote = struct(
            lit(self.agreement.get(_OVERALL)), lit(self.overall_code)
        )
        best_vote = greatest(*(f"{feature}_vote" for feature in features))
        prediction = coalesce(
            best_vote, fallback_vote.cast("struct<confidence: double, code: string>")
        )
        prediction_columns = prediction["code"].alias("predicted_code"), prediction[
            "confidence"
        ].alias("confidence")
        return scored_df.select(*profiles.columns, *prediction_columns)


def suggest_segment_codes(profiles: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled profiles loaded before ``cutoff`` and predict a code for all other profiles."""
    is_training = coalesce(
        ~is_blank(col("pre_seg_cd")) & (col("loaded_at") < lit(cutoff)), lit(False)
    )
    predictions = SegmentModel.fit(profiles.where(is_training)).predict(
        profiles.where(~is_training)
    )
    return predictions.select(
        "cust_id",
        "cust_id_type",
        "rev_profile",
        "loaded_at",
        "pre_seg_cd",
        "predicted_code",
        "confidence",
    )
