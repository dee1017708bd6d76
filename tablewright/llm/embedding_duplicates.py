"""Detect near-duplicate embeddings using range search over a proximity graph with robust pruning.

1. Deduplicate identical vectors into single points and assign the points to overlapping cluster shards.
2. Build a graph for each shard partition, then merge each point's adjacency lists across its shards.
3. Query every point against every partition of its shards, following only the merged edges within
   that partition. Points with a match anywhere are then paired in their first common shard, so each
   pair is counted once regardless of which search found it.
4. Verify the candidates. Tasks return link counts and a spanning forest, never the full list of pairs.
5. Estimate recall against a brute-force search, and retry with a wider search if it is below target.

Steps 1 to 3 replicate each point across shards, so they use int8-quantized vectors and widen the
search range by the maximum quantization error. A candidate that exceeds the threshold by that margin
is a guaranteed link. All others are verified against the original vectors in double precision.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.classes import link_classes
from tablewright.llm.cluster_shards import overlapping_shards, normalize_vectors
from tablewright.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    graph_from_edges,
    range_search,
)
from tablewright.llm.tasks import (
    from_list_array,
    iter_batch_slices,
    map_batches,
    map_groups,
    lengths_to_offsets,
    to_list_array,
)
from tablewright.llm.vector_codes import quantize_int8, cosine_uncertainty_bounds
from tablewright.operators.joins import semi_join, skew_join
from tablewright.runtime.scratch import leaving_only_result, materialize

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 4
_LOW_DEGREE_THRESHOLD = 4
_MATMUL_BATCH_ROWS = 256
_ADJACENCY_SCHEMA = "id long, shard long, part long, parts long, neighbours array<long>"
_TILE_KEYS = ["shard", "low", "high"]
_EDGE_SUMMARY_SCHEMA = "id long, partners long, links long, root long"
_SEARCH_RESULT_SCHEMA = f"{_EDGE_SUMMARY_SCHEMA}, shard long, low long, high long, place long, doubtful binary"


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and tuning parameters for the graph search and recall audit.

    :param overlap: number of nearest clusters a vector is assigned to at each clustering level.
    :param part_vectors: approximate maximum number of vectors per graph.
    :param degree: maximum number of neighbours per node in a single graph.
    :param alpha: pruning relaxation factor; higher values retain more long-range edges.
    :param audit_queries: approximate number of vectors hash-sampled per audit round and compared with all others.
    :param audit_links: number of true links from low-degree vectors after which the audit stops sampling.
    :param audit_draws: maximum number of audit rounds; prevents an all-pairs comparison when a table has no links.
    """

    least_cosine: float = 0.95
    overlap: int = 3
    part_vectors: int = 2048
    degree: int = 20
    beam: int = 16
    alpha: float = 1.2
    audit_queries: int = 2048
    least_recall: float = 0.9
    audit_links: int = 100
    audit_draws: int = 32


@leaving_only_result
def embedding_classes(
    embeddings: DataFrame, method: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id``, ``kept`` and the run's
    ``audit_recall``. ``component_id`` is the smallest id in the component. ``audit_recall`` is null
    if the audit sample contains no true links.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Rows with the same id are
    deduplicated to the valid vector with the smallest hash. Rows with a null id are dropped.
    """
    points, id_mapping = _deduplicate_vectors(_prepare_vectors(embeddings))
    for _ in range(_MAX_ATTEMPTS):
        edge_summary = _search(points, method)
        recall = _estimate_recall(points, edge_summary, method)
        if recall is None or recall >= method.least_recall:
            break
        log.warning(
            "recall is only %.3f with %s; searching more widely", recall, method
        )
        method = replace(
            method,
            overlap=method.overlap + 2,
            degree=method.degree + 8,
            beam=method.beam * 2,
        )
    else:
        raise RuntimeError(f"recall stays at {recall:.3f}, below {method.least_recall}")

    components = link_classes(
        edge_summary.where(col("id") != col("root")).selectExpr("id AS a", "root AS b")
    )
    linked_points = materialize(
        edge_summary.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id")
    )
    component_id = coalesce("class_id", "id")
    return skew_join(
        id_mapping, linked_points, on="id", how="left", unique=True
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
        lit(recall).cast("double").alias("audit_recall"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and the vector's 128-bit ``digest``, which is null for zero or invalid vectors."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    digest = when(is_valid, struct(xxhash64(lit(0), vector), xxhash64(lit(1), vector)))
    vectors = embeddings.select(col("vec_id").cast("long"), vector, digest).toDF(
        "id", "vector", "digest"
    )
    return vectors.dropna(subset="id")


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate vectors by digest, keeping the smallest ``id``.

    Returns the distinct points with ``copies`` and ``code``, and a mapping from each ``vec_id`` to its point.
    """
    digests = materialize(
        vectors.groupBy(col("id").alias("vec_id")).agg(F.min("digest").alias("digest"))
    )
    by_digest = digests.dropna().groupBy("digest")
    canonical_ids = materialize(
        by_digest.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    points = vectors.dropDuplicates(["id", "digest"]).join(
        canonical_ids, ["id", "digest"]
    )
    points = points.select(
        "id", "vector", "copies", quantize_int8(col("vector")).alias("code")
    )
    id_mapping = skew_join(digests, canonical_ids, on="digest", how="left", unique=True)
    return materialize(points), materialize(
        id_mapping.select("vec_id", coalesce("id", "vec_id").alias("id"), "copies")
    )


@leaving_only_result
def _search(points: DataFrame, method: GraphSearchConfig) -> DataFrame:
    """Find and verify links, and summarize them per tile and linked point.

    ``partners`` counts matching points, ``links`` also counts their exact duplicates, and ``root`` is
    the point's component root within the tile.
    """
    results = _search_quantized(
        points.select("id", col("code").alias("vector"), "copies"), method
    )
    confirmed = results.where(col("doubtful").isNull()).select(
        "id", "partners", "links", "root"
    )
    unverified = results.where(col("doubtful").isNotNull()).select(
        "id", *_TILE_KEYS, "place", "doubtful"
    )
    # Force a sort-merge join: sparse bitmaps compress so well that their stored size could trigger a broadcast.
    with_vectors = unverified.hint("merge").join(
        semi_join(points.drop("code"), unverified, "id"), "id"
    )
    return confirmed.union(
        map_groups(
            with_vectors,
            _TILE_KEYS,
            lambda tile: _verify_tile(tile, method.least_cosine),
            _EDGE_SUMMARY_SCHEMA,
        )
    )


@leaving_only_result
def _search_quantized(points: DataFrame, method: GraphSearchConfig) -> DataFrame:
    """Search the quantized vectors for confirmed links and unverified candidates.

    Confirmed links are summarized as in ``_search``. Each point that needs verification is returned
    with its index (``place``) and a bitmap of its candidates' indices.
    """

    def build_adjacency_lists(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("lot")
        graph = build_graph(
            normalize_vectors(partition["vector"]),
            method.degree,
            method.beam,
            method.alpha,
        )
        neighbours = to_list_array(
            partition["id"].to_numpy()[graph[graph != NO_NODE]],
            lengths_to_offsets((graph != NO_NODE).sum(axis=1)),
        )
        return partition.select(["id", "shard", "part", "parts"]).append_column(
            "neighbours", neighbours
        )

    shard_assignments = overlapping_shards(
        points, method.least_cosine, method.overlap, method.part_vectors
    )
    sharded_points = shard_assignments.join(points.drop("copies"), "id").withColumn(
        "lot", xxhash64("shard", "id")
    )
    graphs = map_groups(
        sharded_points, ["shard", "part"], build_adjacency_lists, _ADJACENCY_SCHEMA
    )
    merged_adjacency = graphs.groupBy("id").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
        collect_list(struct("shard", "part", "parts")).alias("places"),
    )
    # Join each vector to its merged adjacency list once, before replicating it across shards.
    nodes = points.join(materialize(merged_adjacency), "id").withColumn(
        "shards", col("places.shard")
    )
    matched_ids = map_groups(
        _assign_tiles(nodes),
        _TILE_KEYS,
        lambda tile: _search_tile(tile, method),
        "id long",
    )
    nodes = semi_join(
        nodes.drop("neighbours"), materialize(matched_ids.distinct()), "id"
    )
    return map_groups(
        _assign_tiles(nodes),
        _TILE_KEYS,
        lambda tile: _find_tile_pairs(tile, method),
        _SEARCH_RESULT_SCHEMA,
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Replicate each point to every tile (pair of partitions within a shard) that includes its own partition."""
    assignments = nodes.select("*", inline("places")).drop("places")
    partition_pairs = assignments.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    tiles = partition_pairs.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    return tiles.drop("other", "parts")


def _search_tile(tile: pa.Table, method: GraphSearchConfig) -> pa.Table:
    """Range-search one partition against itself, or two against each other, and return the ids with a match."""
    tile = tile.sort_by([("part", "ascending"), ("id", "ascending")])
    num_low_rows = pc.sum(pc.equal(tile["part"], tile["low"])).as_py()
    low = slice(0, num_low_rows)
    high = slice(num_low_rows, tile.num_rows)
    searches = (
        [(low, low)]
        if tile["low"][0] == tile["high"][0]
        else [(low, high), (high, low)]
    )
    vectors = normalize_vectors(tile["vector"])
    candidates = np.zeros((tile.num_rows, tile.num_rows), bool)
    min_cosine, _ = cosine_uncertainty_bounds(tile["vector"], method.least_cosine)
    for queries, nodes in searches:
        if candidates[queries, nodes].size:
            graph = _induced_subgraph(tile[nodes])
            candidates[queries, nodes] = range_search(
                vectors[nodes], graph, vectors[queries], min_cosine, method.beam
            )
    np.fill_diagonal(candidates, False)
    return tile.select(["id"]).filter(
        pa.array(candidates.any(axis=0) | candidates.any(axis=1))
    )


def _find_tile_pairs(tile: pa.Table, method: GraphSearchConfig) -> pa.Table:
    """Return a tile's confirmed links and unverified candidates, skipping pairs that share an earlier shard."""
    tile = tile.sort_by("id")
    vectors = normalize_vectors(tile["vector"])
    parts = tile["part"].to_numpy()
    candidate_threshold, confirmed_threshold = cosine_uncertainty_bounds(
        tile["vector"], method.least_cosine
    )
    batch_starts = range(0, tile.num_rows, _MATMUL_BATCH_ROWS)
    candidates = np.vstack(
        [
            vectors[start : start + _MATMUL_BATCH_ROWS] @ vectors.T
            >= candidate_threshold
            for start in batch_starts
        ]
    )
    if tile["low"][0] != tile["high"][0]:
        candidates &= parts[:, None] != parts
    np.fill_diagonal(candidates, False)

    tile, candidates = _drop_isolated_points(tile, candidates | candidates.T)
    candidates &= ~_share_earlier_shard(tile)
    confirmed = _filter_by_cosine(tile, candidates, confirmed_threshold)
    parts = _summarize_edges(tile, confirmed), _encode_candidate_bitmaps(
        tile, candidates & ~confirmed
    )
    return pa.concat_tables(parts, promote_options="default")


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile's remaining candidates against the full-precision vectors."""
    tile = tile.sort_by("place")
    bitmaps = np.frombuffer(b"".join(tile["doubtful"].to_pylist()), np.uint8).reshape(
        tile.num_rows, -1
    )
    candidates = np.unpackbits(bitmaps, axis=1, count=tile.num_rows)
    return _summarize_edges(tile, _filter_by_cosine(tile, candidates, min_cosine))


def _filter_by_cosine(
    tile: pa.Table, candidates: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Keep candidates that meet ``min_cosine``. Each pair is computed once, so the matrix stays symmetric."""
    adjacency = np.triu(candidates).astype(bool)
    if adjacency.any():
        vectors = normalize_vectors(tile["vector"])
        for node in np.flatnonzero(adjacency.any(axis=1)):
            neighbours = np.flatnonzero(adjacency[node])
            adjacency[node, neighbours] = (
                vectors[neighbours] @ vectors[node] >= min_cosine
            )
    return adjacency | adjacency.T


def _summarize_edges(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    tile, adjacency = _drop_isolated_points(tile, adjacency)
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.array(
        [copies[neighbour_mask].sum() for neighbour_mask in adjacency], np.int64
    )
    return pa.table(
        {
            "id": ids,
            "partners": adjacency.sum(axis=1),
            "links": link_counts,
            "root": ids[_component_roots(adjacency)],
        }
    )


def _encode_candidate_bitmaps(tile: pa.Table, candidates: np.ndarray) -> pa.Table:
    tile, candidates = _drop_isolated_points(tile, candidates)
    indices = pa.array(np.arange(tile.num_rows))
    bitmaps = pa.array(
        [row.tobytes() for row in np.packbits(candidates, axis=1)], pa.binary()
    )
    return (
        tile.select(["id", *_TILE_KEYS])
        .append_column("place", indices)
        .append_column("doubtful", bitmaps)
    )


def _drop_isolated_points(
    tile: pa.Table, adjacency: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Drop points with no neighbours from both the tile and its symmetric adjacency matrix."""
    has_neighbour = adjacency.any(axis=1)
    return (
        tile.filter(pa.array(has_neighbour)),
        adjacency[np.ix_(has_neighbour, has_neighbour)],
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using BFS on a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), NO_NODE)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] == NO_NODE else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (roots == NO_NODE)
            )
    return roots


def _induced_subgraph(partition: pa.Table) -> np.ndarray:
    """Restrict the merged adjacency lists to edges within the partition, which must be sorted by ascending id."""
    ids, (neighbours, offsets) = partition["id"].to_numpy(), from_list_array(
        partition["neighbours"]
    )
    sources = np.repeat(np.arange(len(ids)), np.diff(offsets))
    targets = np.searchsorted(ids, neighbours)
    in_partition = ids.take(targets, mode="clip") == neighbours
    return graph_from_edges(len(ids), sources[in_partition], targets[in_partition])


def _share_earlier_shard(tile: pa.Table) -> np.ndarray:
    shards, offsets = from_list_array(tile["shards"])
    point_indices = np.repeat(np.arange(tile.num_rows), np.diff(offsets))
    is_earlier = shards < tile["shard"].to_numpy()[point_indices]
    earlier_shards, shard_indices = np.unique(shards[is_earlier], return_inverse=True)
    membership = np.zeros((tile.num_rows, len(earlier_shards)), np.float32)
    membership[point_indices[is_earlier], shard_indices] = 1
    return membership @ membership.T > 0


def _estimate_recall(
    points: DataFrame, edge_summary: DataFrame, method: GraphSearchConfig
) -> float | None:
    """Estimate recall on sampled queries as the lower of the micro and macro averages.

    Low-degree and high-degree queries are scored separately so that dense clusters cannot mask misses
    on low-degree queries, and the lower score is returned. Returns None if the sample has no true links.
    """
    num_buckets = math.ceil(points.count() / method.audit_queries)
    low_degree, high_degree = [], []
    for bucket in range(min(num_buckets, method.audit_draws)):
        sample = points.where(pmod(xxhash64("id"), lit(num_buckets)) == bucket)
        for query in _compare_with_exact_search(
            sample.select("id", "vector").toArrow(), points, edge_summary, method
        ).collect():
            (low_degree if query.due <= _LOW_DEGREE_THRESHOLD else high_degree).append(
                (query.partners, query.due)
            )
        if sum(expected for _, expected in low_degree) >= method.audit_links:
            break
    strata = (np.transpose(stratum) for stratum in (low_degree, high_degree) if stratum)
    recalls = [
        min(found.sum() / expected.sum(), (found / expected).mean(), 1.0)
        for found, expected in strata
    ]
    return float(min(recalls)) if recalls else None


def _compare_with_exact_search(
    queries: pa.Table,
    points: DataFrame,
    edge_summary: DataFrame,
    method: GraphSearchConfig,
) -> DataFrame:
    """Return the exact (``due``) and graph-search (``partners``) match counts for each query with true links."""
    queries_by_dimension = {
        dimension: (ids, vectors)
        for dimension, ids, vectors in _group_by_dimension(queries)
    }

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, ids, vectors in chain.from_iterable(
            map(_group_by_dimension, iter_batch_slices(batches))
        ):
            if dimension in queries_by_dimension:
                query_ids, query_vectors = queries_by_dimension[dimension]
                is_match = (query_vectors @ vectors.T >= method.least_cosine) & (
                    query_ids[:, None] != ids
                )
                match_counts = is_match.sum(axis=1)
                yield pa.record_batch({"id": query_ids, "due": match_counts}).filter(
                    match_counts > 0
                )

    expected_counts = map_batches(
        points.select("id", "vector"), count_matches, "id long, due long"
    )
    combined_counts = expected_counts.unionByName(
        edge_summary.select("id", "partners"), allowMissingColumns=True
    ).fillna(0)
    return (
        combined_counts.groupBy("id")
        .agg(F.sum("due").alias("due"), F.sum("partners").alias("partners"))
        .where("due > 0")
    )


def _group_by_dimension(
    points: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct vector dimension with its ids and normalized vectors."""
    dimensions = pc.list_value_length(points["vector"]).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        group = points.filter(dimensions == dimension)
        yield dimension, group["id"].to_numpy(), normalize_vectors(group["vector"])
