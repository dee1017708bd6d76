"""Tests for graph-based embedding deduplication, checked against brute-force pairwise comparison."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import embedding_duplicates
from tablewright.llm.cluster_shards import overlapping_shards, normalize_vectors
from tablewright.llm.embedding_duplicates import GraphSearchConfig, embedding_classes
from tablewright.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    range_search,
    robust_prune,
)
from tablewright.llm.vector_codes import cosine_uncertainty_bounds, encode
from tablewright.runtime.session import create_local_dataframe
from tests.llm.corpus import connected_components, create_documents_df
from tests.support import assert_rows, rows_of

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def generate_test_vectors():
    """Generate unrelated vectors, pairs just above and below the similarity threshold, and exact duplicates.

    About a third of the vectors form one dense cluster.
    """
    rng = np.random.default_rng(0)
    random_vectors = unit(rng.normal(size=(500, 32)))
    dense_cluster = rotate_vectors(
        rng, np.repeat(random_vectors[:1], 400, axis=0), 0.985
    )
    near = rotate_vectors(rng, random_vectors[1:151], 0.9501)
    far = rotate_vectors(rng, random_vectors[151:251], 0.9499)
    return rng.permutation(
        np.vstack(
            [
                random_vectors,
                dense_cluster,
                near,
                far,
                near[:20],
                near[:10],
                dense_cluster[:10],
            ]
        )
    )


def test_robust_prune_prefers_diverse_neighbours_over_closer_redundant_ones():
    angles = np.radians([0, 10, 12, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, NO_NODE]]), 3, 1.2
    ).tolist() == [[1, 3, NO_NODE]]


def test_range_search_results_are_not_limited_by_beam_width():
    points = generate_test_vectors()
    actual = range_search(points, build_graph(points, 20, 16, 1.2), points, 0.95, 16)
    expected = points @ points.T >= 0.95
    assert not (actual & ~expected).any()
    assert (actual.sum(axis=1) / expected.sum(axis=1)).mean() >= 0.97


@pytest.mark.parametrize("length", [2, 3, 64, 1000])
def test_quantized_pairs_at_threshold_fall_within_uncertainty_bounds(length):
    rng = np.random.default_rng(length)
    originals = unit(
        np.vstack([rng.normal(size=(100, length)), rng.standard_cauchy((100, length))])
    )
    for pair in zip(originals, rotate_vectors(rng, originals, 0.95), strict=True):
        codes = encode(pa.array(pair))
        lower_bound, upper_bound = cosine_uncertainty_bounds(codes, 0.95)
        assert lower_bound <= np.dot(*normalize_vectors(codes)) < upper_bound


def test_borderline_pairs_are_verified_at_full_precision(spark):
    rng = np.random.default_rng(3)
    originals = unit(rng.normal(size=(40, 32)))
    above_threshold = rotate_vectors(rng, originals[:20], 0.95 + 1e-9)
    below_threshold = rotate_vectors(rng, originals[20:], 0.95 - 1e-9)
    embeddings_df = create_documents_df(
        spark,
        enumerate(np.vstack([originals, above_threshold, below_threshold]).tolist()),
        EMBEDDING_SCHEMA,
    )
    expected = [(vec_id, int(vec_id % 40 < 20)) for vec_id in range(80)]
    assert_rows(embedding_classes(embeddings_df).select("vec_id", "n_links"), expected)


def test_links_across_shards_and_parts_are_counted_once(spark, as_if_large):
    vectors = generate_test_vectors()
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    expected = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    embeddings_df = create_documents_df(
        spark, enumerate((vectors * 3).tolist()), EMBEDDING_SCHEMA
    )
    actual = sorted(
        rows_of(embedding_classes(embeddings_df, GraphSearchConfig(part_vectors=200)))
    )
    ids, link_counts, component_ids, is_kept, recalls = map(
        np.array, zip(*actual, strict=True)
    )
    assert ids.tolist() == list(expected) and (is_kept == (ids == component_ids)).all()
    assert (link_counts <= adjacency.sum(axis=1)).all() and link_counts.sum() % 2 == 0
    assert all(
        expected[vec_id] == expected[component_id]
        for vec_id, component_id in enumerate(component_ids)
    )
    assert link_counts.sum() >= 0.98 * adjacency.sum()
    assert (link_counts[adjacency.sum(axis=1) == 1] == 1).mean() >= 0.95
    assert recalls[0] >= 0.95


def test_two_level_clustering_adds_shards_per_vector_and_colocates_pairs(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.normal(size=(1500, 32)))
    vectors = np.vstack([originals, rotate_vectors(rng, originals, 0.95)])
    vectors_df = create_documents_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    assignments_df = overlapping_shards(
        vectors_df, 0.95, overlap=3, part_vectors=250, most_centres=16
    )
    shards_by_id = defaultdict(set)
    for vec_id, shard in rows_of(assignments_df.select("id", "shard")):
        shards_by_id[vec_id].add(shard)
    assert (
        len(shards_by_id) == len(vectors) and max(map(len, shards_by_id.values())) == 6
    )
    assert (
        np.mean(
            [
                bool(shards_by_id[vec_id] & shards_by_id[vec_id + 1500])
                for vec_id in range(1500)
            ]
        )
        >= 0.97
    )


def test_search_is_widened_when_recall_audit_fails(spark, caplog):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(150, 16)))
    embeddings_df = create_documents_df(
        spark,
        enumerate(
            np.vstack([originals, rotate_vectors(rng, originals, 0.951)]).tolist()
        ),
        EMBEDDING_SCHEMA,
    )
    link_counts = rows_of(
        embedding_classes(embeddings_df, GraphSearchConfig(degree=2, beam=2)).select(
            "n_links"
        )
    )
    assert "searching more widely" in caplog.text
    assert link_counts.count((1,)) >= 0.9 * 300


def test_zero_and_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    matching_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [1e300, 1e299]),
        (23, [1e-300, 0.0]),
    ]
    unmatched_rows = [(24, [1.0, 0.0, 0.0]), (25, [-1.0, 0.0]), (None, [1.0, 0.0])]
    result_df = embedding_classes(
        create_documents_df(
            spark,
            [*enumerate(invalid_vectors), *matching_rows, *unmatched_rows],
            EMBEDDING_SCHEMA,
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 24, 25)
    ]
    assert_rows(
        result_df.drop("audit_recall"),
        [*singletons, *((vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24))],
    )


def test_rows_with_same_id_are_deduplicated_to_one_valid_vector(spark):
    rows = [
        (1, None),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.01]),
        (2, [1.0, 0.0]),
        (3, [1.0, 0.01]),
    ]
    result_df = embedding_classes(create_documents_df(spark, rows, EMBEDDING_SCHEMA))
    assert_rows(
        result_df.drop("audit_recall"),
        [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(embedding_classes(create_documents_df(spark, [], EMBEDDING_SCHEMA)), [])


def run_recall_audit(spark, vectors, neighbour_counts, config=GraphSearchConfig()):
    vectors_df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )
    return embedding_duplicates._estimate_recall(
        vectors_df,
        create_local_dataframe(spark, neighbour_counts, "id long, partners long"),
        config,
    )


def test_recall_audit_returns_none_when_no_links_exist(spark):
    assert run_recall_audit(spark, np.eye(8), []) is None


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(4)
    originals = unit(rng.normal(size=(11, 32)))
    dense_cluster = rotate_vectors(rng, np.repeat(originals[:1], 300, axis=0), 0.999)
    vectors = np.vstack(
        [dense_cluster, originals[1:], rotate_vectors(rng, originals[1:], 0.96)]
    )
    assert (
        run_recall_audit(spark, vectors, [(vec_id, 299) for vec_id in range(300)]) == 0
    )


def test_recall_audit_keeps_sampling_until_it_finds_rare_links(spark):
    rng = np.random.default_rng(5)
    random_vectors = unit(rng.normal(size=(200, 32)))
    vectors = np.vstack([random_vectors, rotate_vectors(rng, random_vectors[:1], 0.96)])
    assert (
        run_recall_audit(spark, vectors, [], GraphSearchConfig(audit_queries=25)) == 0
    )


def test_pair_missed_in_first_shard_and_found_later_is_counted_once(spark, monkeypatch):
    original_search_tile = embedding_duplicates._search_tile

    def search_tile_skipping_first_shard(tile, config):
        return original_search_tile(
            tile[:1] if tile["shard"][0].as_py() == 0 else tile, config
        )

    assignments = [(vec_id, shard, 0, 1) for vec_id in (1, 2) for shard in range(3)]
    assignments_df = create_local_dataframe(
        spark, assignments, "id long, shard long, part long, parts long"
    )
    monkeypatch.setattr(
        embedding_duplicates, "overlapping_shards", lambda *_: assignments_df
    )
    monkeypatch.setattr(
        embedding_duplicates, "_search_tile", search_tile_skipping_first_shard
    )
    result_df = embedding_classes(
        create_documents_df(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.1])], EMBEDDING_SCHEMA)
    )
    assert_rows(result_df, [(1, 1, 1, True, 1.0), (2, 1, 1, False, 1.0)])
