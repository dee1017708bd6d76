"""Tests for Order MinHash near-duplicate clustering, checked against brute-force pairwise alignment."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import alignment, classes
from tablewright.llm.alignment import (
    meets_similarity_threshold,
    banded_lcs_length,
    order_minhash,
    find_spanning_edges,
)
from tablewright.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tablewright.llm.words import mix64
from tablewright.runtime.session import create_local_dataframe
from tests.llm.corpus import (
    connected_components,
    create_documents_df,
    replace_random_words,
    generate_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows

sequences = st.lists(st.integers(0, 3), min_size=1, max_size=24)


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for symbol_a in a:
        previous_row, row = row, [0]
        for index, symbol_b in enumerate(b):
            row.append(
                previous_row[index] + 1
                if symbol_a == symbol_b
                else max(row[-1], previous_row[index + 1])
            )
    return row[-1]


def is_near_duplicate(a, b, threshold=Fraction(4, 5)):
    if sum(map(set(b).__contains__, a)) < threshold * len(a):
        return False
    matches = lcs_length(a, b)
    return matches >= threshold * (len(a) + len(b) - matches)


def shingles(text):
    words = text.lower().split()
    return [tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))]


def hashed(symbols):
    return mix64(np.array(symbols, np.uint64) + np.uint64(1))


@settings(deadline=None)
@given(
    sequences,
    sequences,
    st.sampled_from([Fraction(1, 2), Fraction(2, 3), Fraction(4, 5), Fraction(1)]),
)
def test_similarity_check_matches_full_lcs_reference(a, b, threshold):
    for candidate in (b, a[1:] + b[:2], b[:1] + a):
        assert meets_similarity_threshold(
            hashed(a), hashed(candidate), float(threshold)
        ) == is_near_duplicate(a, candidate, threshold)


def test_banded_lcs_propagates_carries_across_blocks_in_narrowest_band(monkeypatch):
    monkeypatch.setattr(alignment, "_COLUMNS_PER_BLOCK", 3)
    rng = random.Random(0)
    for _ in range(500):
        a, b = (rng.choices("abc", k=rng.randrange(1, 30)) for _ in range(2))
        matches = lcs_length(a, b)
        assert banded_lcs_length(a, b, len(b) - matches, len(a) - matches) == matches


@settings(deadline=None)
@given(st.lists(sequences, min_size=1, max_size=10))
def test_spanning_forest_preserves_connected_components(texts):
    indices = range(len(texts))
    spanning_edges = list(
        find_spanning_edges(list(map(hashed, texts)), indices, len(texts), 0.5)
    )
    all_edges = [
        (a, b)
        for a, b in itertools.combinations(indices, 2)
        if is_near_duplicate(texts[a], texts[b], Fraction(1, 2))
    ]
    assert connected_components(indices, spanning_edges) == connected_components(
        indices, all_edges
    )
    assert len(spanning_edges) < len(texts)


def test_sketches_are_sensitive_to_order_and_repetition():
    def compute_collision_rate(a, b):
        return np.mean(
            order_minhash(hashed(a), 2000, 2) == order_minhash(hashed(b), 2000, 2)
        )

    tokens = list(range(900))
    assert compute_collision_rate(
        tokens, [*tokens[:800], *range(1000, 1100)]
    ) == pytest.approx(0.8**2, abs=0.05)
    assert compute_collision_rate(tokens, tokens[450:] + tokens[:450]) == pytest.approx(
        0.5, abs=0.05
    )
    assert compute_collision_rate(tokens, tokens[::-1]) == 0
    assert compute_collision_rate(tokens, tokens * 2) < 0.35


@pytest.mark.parametrize("slice_texts", [512, 3])
def test_clusters_match_brute_force_regardless_of_bucket_slice_size(
    spark, request, slice_texts
):
    if slice_texts < 512:
        request.getfixturevalue("as_if_large")
    original = generate_text(0, 120)
    boilerplate = generate_text(1, 90)
    edit_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, seed: replace_random_words(text, seed, 2),
            initial=generate_text(2, 120),
        )
    )
    texts = [
        *[original] * 120,
        original.upper().replace(" ", "\n "),
        *(
            replace_random_words(original, seed, 1 + seed % 4)
            for seed in range(100, 130)
        ),
        *(
            f"{boilerplate} {generate_text(seed, seed % 40)}"
            for seed in range(200, 240)
        ),
        *edit_chain,
        f"{generate_text(3, 60)} {generate_text(4, 60)}",
        f"{generate_text(4, 60)} {generate_text(3, 60)}",
        " ".join([generate_text(5, 12)] * 10),
        replace_random_words(" ".join([generate_text(5, 12)] * 10), 6, 1),
        *(generate_text(seed, 50) for seed in range(300, 320)),
    ]
    random.Random(0).shuffle(texts)
    first_ids = {text: texts.index(text) for text in texts}
    edges = [
        (first_ids[a], first_ids[b])
        for a, b in itertools.combinations(first_ids, 2)
        if is_near_duplicate(shingles(a), shingles(b))
    ]
    expected = connected_components(
        range(len(texts)),
        edges + [(doc_id, first_ids[text]) for doc_id, text in enumerate(texts)],
    )
    docs_df = create_documents_df(
        spark, [(doc_id, text, "hot") for doc_id, text in enumerate(texts)]
    )
    result_df = near_duplicate_classes(docs_df, OrderMinHash(slice_texts=slice_texts))
    assert_rows(
        result_df,
        [
            (doc_id, class_id, doc_id == class_id, 1)
            for doc_id, class_id in expected.items()
        ],
    )


def test_finds_duplicates_that_share_only_an_oversized_bucket(spark):
    boilerplate = generate_text(1, 200)
    texts = [
        f"{boilerplate} {generate_text(seed, suffix_length)}"
        for seed, suffix_length in enumerate([2, 30, 46, 48, *[70] * 40], start=10)
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    result_df = near_duplicate_classes(
        docs_df, OrderMinHash(sketches=2, picks=1, slice_texts=1)
    )
    assert_rows(result_df.where("NOT kept"), [(1, 0, False, 1), (2, 0, False, 1)])


def test_edge_case_rows_are_deduplicated_to_one_row_per_cluster(spark):
    rows = [
        *generate_edge_case_documents(),
        (6, replace_random_words(generate_text(1, 60_000), 0, 500), "c"),
        (7, "ONE", "c"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        {row for row in rows if row[0] not in (2, 3, 6, 7)},
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows(near_duplicate_classes(create_documents_df(spark, [])), [])


def test_connected_components_match_on_small_and_large_graph_code_paths(
    spark, monkeypatch
):
    rng = random.Random(3)
    edges = [(rng.randrange(-40, 40), rng.randrange(40, 90)) for _ in range(60)]
    edges_df = create_local_dataframe(spark, edges, "a long, b long")
    expected = connected_components(set(itertools.chain(*edges)), edges)
    assert_rows(classes.link_classes(edges_df), expected.items())
    monkeypatch.setattr(classes, "LINKS_PER_TASK", 0)
    assert_rows(classes.link_classes(edges_df), expected.items())


def test_small_graph_is_contracted_per_partition_then_merged(spark, monkeypatch):
    original_least_connected = classes._least_connected

    def least_connected_with_size_check(nodes, a, b):
        if len(a) > 10:
            raise ValueError("a task got the links of several partitions")
        return original_least_connected(nodes, a, b)

    monkeypatch.setattr(classes, "_least_connected", least_connected_with_size_check)
    chain_df = spark.range(0, 40, numPartitions=4).selectExpr("id AS a", "id + 1 AS b")
    assert_rows(classes.link_classes(chain_df), [(node, 0) for node in range(41)])
