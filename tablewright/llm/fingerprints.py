"""Bottom-k MinHash sketches of a text's distinct shingles (Broder 1997; Cohen and Kaplan 2007).

A sketch is an ascending array of the ``k`` smallest non-negative 63-bit shingle hashes. A sketch with
fewer than ``k`` hashes covers every shingle, so its estimates are exact. Sketches are only comparable
if they use the same ``k``. Only hashing runs in Python; merging and all estimates are column expressions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from tablewright.functions.names import column
from tablewright.llm.tasks import map_texts
from tablewright.llm.words import SHINGLE_WORDS, shingle_sequences

SKETCH_SIZE = 64

_HASH_RANGE = float(2**63)
_HEX_DIGITS = 16


def minhash_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a whole text, ignoring differences in case and whitespace.

    Null, empty or blank text produces an empty sketch. Text shorter than a shingle is treated as one shingle.
    """

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        sequences = shingle_sequences(texts, shingle_words)
        sorted_hashes = (
            np.sort(shingles >> np.uint64(1)).view(np.int64) for shingles in sequences
        )
        return pa.array(
            [hashes[np.diff(hashes, prepend=-1) != 0][:k] for hashes in sorted_hashes],
            pa.list_(pa.int64()),
        )

    return map_texts(text, compute_bottom_k, "array<long>")


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    Merging the sketches of chunks that overlap by one word less than a shingle gives exactly the full text's sketch.
    """
    return F.slice(sort_array(array_union(a, b)), 1, k)


def merge_sketches_by(sketches: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Return one merged ``sketch`` per value of ``key``, including null. Null sketches are treated as empty.

    Hashes are shuffled by value and each task emits only its ``k`` smallest per key, so a key can have
    any number of rows.
    """
    hashes = sketches.select(
        column(key).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.withColumn("place", rank).where(col("place") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the merged sketch found in both inputs; 1 if both are empty."""
    union = merge(a, b, k)
    return _size_ratio(array_intersect(array_intersect(a, b), union), union)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``a`` that also occur in ``b``; 1 if ``a`` is empty.

    Only hashes within the bottom-k range of ``b`` are comparable. Returns null if ``b`` represents a
    set so much larger that no hash of ``a`` falls in that range.
    """
    comparable_hashes = when(size(b) < k, a).otherwise(
        F.filter(a, lambda value: value <= get(b, k - 1))
    )
    return when(
        (size(comparable_hashes) > 0) | (size(a) == 0),
        _size_ratio(array_intersect(a, b), comparable_hashes),
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    estimate = (k - 1) * _HASH_RANGE / get(hashes, k - 1)
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(estimate)


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(
            transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(fingerprint: Column) -> Column:
    """Decode a hex string produced by ``to_hex`` into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, 10).cast("long"))


def _size_ratio(subset: Column, superset: Column) -> Column:
    return coalesce(try_divide(size(subset), size(superset)), lit(1.0))
