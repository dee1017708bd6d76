"""Tests that packed sequences contain every token exactly once, with little padding."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import plans
from tablewright.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack,
    place,
)
from tablewright.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import create_documents_df, generate_edge_case_documents, select
from tests.support import assert_rows, rows_of

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0ΣİÉßJe\u0301\u030c\u0338<=.7",
    *"'s 'LL Word <|endoftext|> <|ENDOFTEXT|>".split(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1
    )


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(placements):
    """Return each sequence's length, asserting its ``(sequence, offset, length)`` chunks are contiguous from 0."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@pytest.fixture(scope="module")
def encoder(vocabulary):
    loaded_encoder = vocabulary.load()
    assert type(loaded_encoder) is not Encoder
    return loaded_encoder


def encode_texts(encoder, texts):
    return [
        np.frombuffer(token_ids, "<u4").tolist()
        for token_ids in encoder.encode(pa.array(texts))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_latin_character_encoding_matches_reference_tokenizer(encoder, ids_of):
    texts = [f"A{chr(code_point)}b {chr(code_point)}." for code_point in range(0x250)]
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " Two  Words\n"
    assert encode_texts(Vocabulary(path, 7).load(), [text]) == [
        [*Tokenizer.from_file(path).encode(text).ids, 7]
    ]


@given(st.lists(st.integers(1, 12), max_size=9), st.integers(0, 40))
def test_subset_sum_matches_brute_force_optimum(lengths, capacity):
    length_counts = Counter(lengths)
    selected_counts = solve_subset_sum(sorted(length_counts), length_counts, capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in itertools.combinations(lengths, size)
    )
    assert selected_counts <= length_counts
    assert sum(selected_counts.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_fills_sequences_where_greedy_packing_would_leave_gaps():
    lengths = [5, 4, 3, 3, 3, 2] * 50
    assert (
        get_sequence_lengths(zip(*place(lengths, 10), lengths, strict=True))
        == [10] * 100
    )


def test_packed_documents_contain_every_token_once_with_little_padding(
    spark, sample_data, ids_of
):
    packed_df = plans.packed_documents(spark, sample_data.path)
    expected = []
    for doc_id, text in select(sample_data.path, "SELECT doc_id, text FROM documents"):
        token_ids = np.array(ids_of(text), "<u4")
        chunks = {
            start: token_ids[start : start + 2048]
            for start in range(0, len(token_ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks.items()
        ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    )
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, ids_of):
    packed_df = pack(
        tokenize_and_split(
            create_documents_df(spark, generate_edge_case_documents()), vocabulary, 100
        ),
        100,
        pieces_per_shard=300,
    )
    chunk_counts = Counter()
    for _, doc_ids, lengths, input_ids in rows_of(
        assemble_sequences(packed_df, 100, pad_id=-1)
    ):
        offsets = list(itertools.accumulate(lengths, initial=0))
        chunk_counts.update(
            zip(
                doc_ids,
                (input_ids[start:end] for start, end in itertools.pairwise(offsets)),
                strict=True,
            )
        )
        assert input_ids[offsets[-1] :] == (
            () if offsets[-1].bit_count() == 1 else (-1,) * (100 - offsets[-1])
        )
    expected_tokens = [
        (doc_id, tuple(ids_of(text)))
        for doc_id, text, _ in generate_edge_case_documents()
    ]
    assert chunk_counts == Counter(
        (doc_id, token_ids[start : start + 100])
        for doc_id, token_ids in expected_tokens
        for start in range(0, len(token_ids), 100)
    )


def test_pack_spreads_identical_chunks_across_shards_and_preserves_extra_columns(spark):
    rng = random.Random(0)
    rows = [(7,)] * 600 + [(rng.randint(1, 64),) for _ in range(1200)]
    packed_df = pack(
        create_documents_df(spark, rows, "length long"), 64, pieces_per_shard=300
    )
    placements = rows_of(
        packed_df.where("shard = 'clash'").select("sequence_id", "offset", "length")
    )
    assert sum(get_sequence_lengths(placements)) == sum(length for (length,) in rows)
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, _, _ in placements).values())
        < 400
    )


def test_pack_handles_empty_input_and_rejects_invalid_chunk_lengths(spark, vocabulary):
    assert_rows(
        assemble_sequences(
            pack(tokenize_and_split(create_documents_df(spark, []), vocabulary))
        ),
        [],
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(create_documents_df(spark, [(1,), (0,), (None,), (2049,)], "length long"))
