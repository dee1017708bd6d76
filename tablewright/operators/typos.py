"""Fuzzy join keys for strings of any length within a Damerau-Levenshtein distance of 1.

An edit is a single-character substitution, deletion or insertion, or a transposition of two
adjacent characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    md5,
    reverse,
    right,
    sequence,
    sqrt,
    substr,
    when,
)

_MIN_SEGMENT_LENGTH = 5
_ANY, _SWAPPED = "\x01", "\x02"
_BINARY_SEARCH_STEPS = [2**power for power in reversed(range(31))]


def within_one_edit(a: Column, b: Column) -> Column:
    """Return whether two strings differ by at most one edit, or null if either is null."""

    def extend_common_prefix(prefix_len: Column, step: Column) -> Column:
        next_len = prefix_len + step
        return when(
            (next_len <= length(a)) & (left(a, next_len) == left(b, next_len)), next_len
        ).otherwise(prefix_len)

    def matches_after_edit(prefix_len: Column) -> Column:
        def suffixes_match(skip_a: int, skip_b: int) -> Column:
            return substr(a, prefix_len + skip_a + 1) == substr(
                b, prefix_len + skip_b + 1
            )

        is_transposed = reverse(substr(a, prefix_len + 1, lit(2))) == substr(
            b, prefix_len + 1, lit(2)
        )
        return (
            suffixes_match(1, 1)
            | suffixes_match(0, 1)
            | suffixes_match(1, 0)
            | (is_transposed & suffixes_match(2, 2))
        )

    return aggregate(
        lit(_BINARY_SEARCH_STEPS), lit(0), extend_common_prefix, matches_after_edit
    )


def with_typo_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each short string into one row per wildcard or transposition ``pattern``.

    Two strings share a pattern if and only if they are at most one edit apart.
    """
    text, position = col(text_col), col("_place")
    prefix = left(text, position)
    char_pair = substr(text, position + 1, lit(1)), substr(text, position + 2, lit(1))
    patterns = array(
        concat(prefix, lit(_ANY), substr(text, position + 1)),
        concat(prefix, lit(_ANY), substr(text, position + 2)),
        concat(
            prefix,
            lit(_SWAPPED),
            least(*char_pair),
            greatest(*char_pair),
            substr(text, position + 3),
        ),
    )
    exploded_df = df.withColumn("_place", explode(sequence(lit(0), length(text))))
    return exploded_df.withColumn("pattern", explode(patterns)).drop("_place")


def with_typo_segments(
    df: DataFrame, text_col: str, length_errors: Sequence[int] = (0,)
) -> DataFrame:
    """Explode each string into short segments (``piece``), each with a hash of the surrounding text (``rest``).

    A string and its misspelling share a ``rest`` value whose segments are one edit apart, so a few
    blocking keys rule out nearly all pairs. Segments overlap by one character so that
    transpositions at a boundary are not missed. Both the segment count and the segment length grow
    with the square root of the string length.

    :param length_errors: allowed values of intended length minus actual length; (-1, 0, 1) for misspellings.
    """
    text = col(text_col)
    intended_len = col("_meant_length")
    start = col("_start")
    step = greatest(sqrt(F.abs(intended_len)).cast("int"), lit(_MIN_SEGMENT_LENGTH))
    suffix_len = greatest(intended_len - start - step - 1, lit(0))
    return (
        df.withColumn(
            "_meant_length",
            explode(array(*(length(text) + error for error in length_errors))),
        )
        .withColumn(
            "_start",
            explode(when(intended_len > 0, sequence(lit(0), intended_len - 1, step))),
        )
        .select(
            *df.columns,
            md5(
                concat_ws(
                    _ANY, intended_len, left(text, start), right(text, suffix_len)
                )
            ).alias("rest"),
            substr(text, start + 1, length(text) - start - suffix_len).alias("piece"),
        )
    )
