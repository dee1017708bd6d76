"""Tokenize a batch of texts into words and word shingles, represented as arrays of hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.tasks import lengths_to_offsets

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Per-word computations therefore run once per distinct word instead of once per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace. The array must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def hash_ngrams(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each n-gram of ``width`` tokens along the last axis."""
    num_ngrams = tokens.shape[-1] - width + 1
    combined = tokens[..., :num_ngrams]
    for offset in range(1, width):
        combined = combined * _GOLDEN_GAMMA + tokens[..., offset : offset + num_ngrams]
    return mix64(combined)


def shingle_sequences(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes in order, using ``width`` lowercased words per shingle.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = Words.of(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    for start, end in pairwise(words.offsets.tolist()):
        yield hash_ngrams(hashes[start:end], max(1, min(width, end - start)))
