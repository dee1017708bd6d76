"""Order MinHash sketches and banded alignment of shingle sequences.

Similarity is the sequence identity of the optimal alignment: ``m / (len(a) + len(b) - m)``, where
``m`` is the length of the longest common subsequence (LCS). It equals the Jaccard similarity of the
shingles when their order is preserved, and is lower when passages have been reordered.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from tablewright.llm.words import hash_ngrams, mix64

_RANKS_PER_BATCH = 1 << 20
_COLUMNS_PER_BLOCK = 2048
_PARITY_BITS_PER_SHINGLE = 8

# Allows a similarity exactly at the threshold to pass despite floating-point rounding.
TOLERANCE = 1e-9


def order_minhash(shingles: np.ndarray, sketches: int, picks: int) -> np.ndarray:
    """Compute one key per sketch from its ``picks`` lowest-hashing shingles, in text order (Marçais et al. 2019).

    Each shingle is hashed with its occurrence number, so repeated shingles count separately.
    """
    if len(shingles) == 0:
        return np.empty(0, np.int64)
    sort_order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[sort_order]
    occurrences = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    hashes = np.empty_like(shingles)
    hashes[sort_order] = mix64(sorted_shingles + occurrences.view(np.uint64))

    picks, multipliers = min(picks, len(shingles)), _hash_multipliers(sketches)
    batch_size = max(1, _RANKS_PER_BATCH // len(shingles))
    positions = [
        np.sort(
            np.argpartition(
                multipliers[start : start + batch_size, None] * hashes, picks - 1
            )[:, :picks]
        )
        for start in range(0, sketches, batch_size)
    ]
    return (
        hash_ngrams(shingles[np.concatenate(positions)], picks)[:, 0] ^ multipliers
    ).view(np.int64)


def max_edit_distance(
    total_length: int | np.ndarray, threshold: float
) -> float | np.ndarray:
    """Return the most insertions and deletions ``threshold`` allows for two sequences of this combined length."""
    return total_length * (1 - threshold) / (1 + threshold) + TOLERANCE


def meets_similarity_threshold(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Check whether the similarity of two non-empty sequences is at least ``threshold``. The result is exact."""
    total_length = len(a) + len(b)
    min_lcs = math.ceil((total_length - max_edit_distance(total_length, threshold)) / 2)
    # Shingles missing from the other sequence never match, and a common prefix or suffix always does.
    a, b = a[_isin_sorted(a, b)], b[_isin_sorted(b, a)]
    if min(len(a), len(b)) < min_lcs:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
        min_lcs = min_lcs - prefix_length
    return (
        min_lcs <= 0
        or banded_lcs_length(a.tolist(), b.tolist(), len(b) - min_lcs, len(a) - min_lcs)
        >= min_lcs
    )


def banded_lcs_length(
    rows: Sequence[int],
    columns: Sequence[int],
    upper_bandwidth: int,
    lower_bandwidth: int,
) -> int:
    """Return the LCS length if the optimal alignment lies within the diagonal band, otherwise a lower bound.

    Each row of the DP table is a bit vector with a zero wherever the score increases (Hyyrö 2004). Columns
    are processed in blocks; each block visits only the rows in its band and passes its carry bits to the next.
    """
    carries, lcs_length = bytearray(len(rows)), 0
    for start in range(0, len(columns), _COLUMNS_PER_BLOCK):
        block = columns[start : start + _COLUMNS_PER_BLOCK]
        match_masks = defaultdict(int)
        for offset, symbol in enumerate(block):
            match_masks[symbol] |= 1 << offset
        row_bits = block_mask = (1 << len(block)) - 1
        for row in range(
            max(0, start - upper_bandwidth),
            min(len(rows), start + len(block) + lower_bandwidth),
        ):
            match_bits = row_bits & match_masks.get(rows[row], 0)
            sum_bits = row_bits + match_bits + carries[row]
            carries[row] = sum_bits >> len(block)
            row_bits = (sum_bits | (row_bits - match_bits)) & block_mask
        lcs_length += len(block) - row_bits.bit_count()
    return lcs_length


def find_spanning_edges(
    sequences: Sequence[np.ndarray],
    class_ids: Sequence[int],
    num_probes: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs that connect each of the first ``num_probes`` sequences to all similar sequences.

    Sequences in the same class are not compared, and each edge merges two classes, so there are fewer
    edges than sequences. Parity bitmaps prune most other pairs with no false negatives, since
    each differing bit implies at least one edit.
    """
    class_ids = np.array(class_ids)
    lengths = np.array([len(sequence) for sequence in sequences])
    num_bits = 64 * math.ceil(lengths.mean() * _PARITY_BITS_PER_SHINGLE / 64)
    bitmaps = np.stack([_parity_bitmap(sequence, num_bits) for sequence in sequences])
    for probe in range(min(num_probes, len(sequences) - 1)):
        max_edits = max_edit_distance(lengths + lengths[probe], threshold)
        is_candidate = (class_ids != class_ids[probe]) & (
            np.abs(lengths - lengths[probe]) <= max_edits
        )
        candidates = np.flatnonzero(is_candidate[probe:]) + probe
        min_edits = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(axis=1)
        for candidate in candidates[min_edits <= max_edits[candidates]].tolist():
            if class_ids[candidate] != class_ids[probe] and meets_similarity_threshold(
                sequences[probe], sequences[candidate], threshold
            ):
                class_ids[class_ids == class_ids[candidate]] = class_ids[probe]
                yield probe, candidate


@functools.cache
def _hash_multipliers(sketches: int) -> np.ndarray:
    """Return one odd multiplier per sketch. Multiplying by an odd number permutes the 64-bit integers."""
    return mix64(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return (
        lookup_values.take(np.searchsorted(lookup_values, values), mode="clip")
        == values
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:length] != b[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _parity_bitmap(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    counts = np.bincount(
        (shingles % np.uint64(num_bits)).view(np.int64), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)
