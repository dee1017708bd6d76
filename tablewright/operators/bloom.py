"""Bloom filter pruning to avoid shuffling wide rows that cannot match a join."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from tablewright.functions.names import column

# Maximum broadcast size, in 64-bit words. Overfilling the filter only raises the false positive rate.
_MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key is null or definitely absent.

    Uses a blocked Bloom filter that stores all bits of a key in one word and is broadcast as a
    table of words. The false positive rate is about 1 in 30. ``keys_df`` should be materialized,
    and both key columns must have the same type.
    """
    num_words = min(max(1, math.ceil(keys_df.count() / _KEYS_PER_WORD)), _MAX_WORDS)
    word_index = pmod(xxhash64(column(key)), lit(num_words)).alias("_word")

    def hash_to_bit(seed: int) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), F.hash(lit(seed), column(key))
        )

    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(hash_to_bit, range(_BITS_PER_KEY))
    )
    bloom_df = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    might_match = column(key).isNotNull() & col("_bits").bitwiseAND(mask).eqNullSafe(
        mask
    )
    columns = list(map(column, df.columns))
    return joined_df.where(might_match).select(columns), joined_df.where(
        ~might_match
    ).select(columns)
