"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Documents are split into full windows plus a remainder. The pieces are hashed into shards of a few
thousand, each a random sample of the lengths, and Spark packs the shards independently. Every
window starts with the longest remaining piece; a subset-sum table over the other lengths then picks
the multiset that fills it closest to capacity (Gupta and Ho 1999; Fleszar and Hindi 2002).
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.llm.tasks import (
    map_batches,
    map_groups,
    map_to_tuples,
    iter_text_chunks,
)
from tablewright.llm.tokens import TOKEN_DTYPE, Vocabulary
from tablewright.runtime.scratch import materialize
from tablewright.runtime.sizes import repartition_for_parallelism

CONTEXT_WINDOW = 2048

_PIECE = "_packing_piece"
_SHARD = "_packing_shard"
_SEQUENCE_BITS = 32


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, window_size: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize ``text`` and split it into pieces of at most ``window_size`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit
    integers). A null or empty text yields only the end token. Every row counts as a document, so
    duplicate rows produce duplicate pieces, and a null ``doc_id`` is preserved.
    """
    token_bytes = TOKEN_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = vocabulary.load()
        for batch in batches:
            encoded = (
                ids
                for chunk in iter_text_chunks(batch["text"])
                for ids in encoder.encode(chunk)
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                num_tokens = len(ids) // token_bytes
                for start in range(0, num_tokens, window_size):
                    piece = ids[
                        start * token_bytes : (start + window_size) * token_bytes
                    ]
                    yield doc_id, start, len(piece) // token_bytes, num_tokens, piece

    texts = repartition_for_parallelism(
        documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return map_to_tuples(
        texts,
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(
    pieces: DataFrame, window_size: int = CONTEXT_WINDOW, pieces_per_shard: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. Every ``length`` must be between 1 and ``window_size``.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    Duplicate rows are separate pieces and are distributed across shards like any others. All columns
    are shuffled once, so drop ``ids`` first if only the layout is needed.
    """
    numbered = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            _PIECE, monotonically_increasing_id()
        )
    )
    num_pieces, num_valid = numbered.agg(
        F.count("*"), count_if(col("length").between(1, window_size))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length between 1 and {window_size}"
        )
    num_shards = max(1, math.ceil(num_pieces / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_PIECE)
        sequence_ids, offsets = place(shard["length"].to_pylist(), window_size)
        sequence_ids += shard[_SHARD][0].as_py() << _SEQUENCE_BITS
        payload = shard.drop_columns([_PIECE, _SHARD])
        return payload.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    sharded = numbered.withColumn(_SHARD, pmod(xxhash64(_PIECE), lit(num_shards)))
    schema = (
        StructType([*sharded.drop(_PIECE, _SHARD).schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_groups(sharded, [_SHARD], pack_shard, schema)


def assemble_sequences(
    packed: DataFrame, window_size: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, piece ``lengths`` and ``input_ids``.

    Sequences are padded to ``window_size`` unless their token count is a power of two.
    """

    def pad(ids: bytes) -> np.ndarray:
        tokens = np.frombuffer(ids, TOKEN_DTYPE).astype(np.int32)
        pad_length = 0 if len(tokens).bit_count() == 1 else window_size - len(tokens)
        return np.pad(tokens, (0, pad_length), constant_values=pad_id)

    def concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = [pad(b"".join(pieces.as_py())) for pieces in batch["ids"]]
            yield batch.drop_columns("ids").append_column(
                "input_ids", pa.array(padded, pa.list_(pa.int32()))
            )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    piece_arrays = sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "pieces.ids",
    )
    schema = "sequence_id long, doc_ids array<long>, lengths array<long>, input_ids array<int>"
    return map_batches(piece_arrays, concat_pieces, schema)


def place(lengths: Sequence[int], window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard-local sequence id and the offset of each piece in a shard."""
    indices_by_length = defaultdict(list)
    for piece_index, length in enumerate(lengths):
        indices_by_length[length].append(piece_index)
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for sequence_id, packed_lengths in enumerate(
        _iter_packed_windows(Counter(lengths), window_size)
    ):
        offset = 0
        for length in packed_lengths:
            piece_index = indices_by_length[length].pop()
            sequence_ids[piece_index], offsets[piece_index] = sequence_id, offset
            offset += length
    return sequence_ids, offsets


def solve_subset_sum(
    lengths: Sequence[int], length_counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the piece counts per length that best fill ``capacity``. ``lengths`` must be sorted ascending.

    Bit ``s`` of the bitset is set if the sum ``s`` is reachable. Long pieces are tried first and the
    search stops at an exact fit, which saves short pieces to fill gaps in later windows.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_counts(
        lengths[: bisect_right(lengths, capacity)], length_counts, capacity
    ):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & capacity_mask
        if reachable >> capacity:
            break
    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, count, reachable_before in reversed(steps):
        if not (reachable_before >> total) & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    lengths: Sequence[int], length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into groups of 1, 2, 4, ..., whose subsets sum to any count up to it."""
    for length in reversed(lengths):
        remaining = min(length_counts[length], capacity // length)
        group_size = 1
        while remaining > 0:
            yield length, min(group_size, remaining)
            remaining -= group_size
            group_size *= 2


def _iter_packed_windows(
    length_counts: Counter[int], window_size: int
) -> Iterator[list[int]]:
    """Yield each window's piece lengths, consuming ``length_counts``. Each pattern is reused as often as possible."""
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = solve_subset_sum(lengths, length_counts, window_size - longest)
        length_counts[longest] += 1
        pattern[longest] += 1
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                lengths.remove(length)
        yield from [sorted(pattern.elements(), reverse=True)] * repeats
