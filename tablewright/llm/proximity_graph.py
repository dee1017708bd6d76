"""A flat, robustly pruned proximity graph over the unit vectors of one shard (Vamana; Subramanya et al. 2019).

A graph is a matrix with one row of neighbors per node, padded with ``NO_NODE``. Search and pruning
are vectorized over batches of nodes.
"""

import numpy as np

NO_NODE = -1

_NODES_PER_BATCH = 256
_MAX_COSINE_DISTANCE = 2

# Range search also traverses nodes within this multiple of the search range, measured in squared distance.
_DETOUR_FACTOR = 1.5


def medoid(points: np.ndarray) -> int:
    """Return the index of the point with the smallest total cosine distance to all others."""
    return int(np.argmax(points @ points.sum(axis=0)))


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting points in batches of increasing size, starting from the medoid.

    For each point, run a greedy search, prune the visited nodes to select neighbors, and add reverse edges.
    """
    points, start = points.astype(np.float32), medoid(points)
    graph = np.full((len(points), degree), NO_NODE)
    pending = np.delete(np.arange(len(points)), start)
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), _NODES_PER_BATCH)]
        )
        candidates = np.hstack(
            greedy_search(points, graph, start, points[batch], beam_width)
        )
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha)
        _add_reverse_edges(points, graph, batch, alpha)
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    start: int,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found for each query, and the nodes expanded during the search."""
    nodes = np.full((len(queries), beam_width), NO_NODE)
    cosines = np.full(nodes.shape, -np.inf, points.dtype)
    nodes[:, 0], cosines[:, 0] = start, queries @ points[start]
    is_open = nodes != NO_NODE
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [start, NO_NODE]] = True
    path = []
    while len(active := np.flatnonzero(is_open.any(axis=1))):
        nearest_open = is_open[active].argmax(axis=1)
        is_open[active, nearest_open] = False
        path.append(np.full(len(queries), NO_NODE))
        path[-1][active] = nodes[active, nearest_open]

        neighbors = graph[path[-1][active]]
        is_new = ~seen[active[:, None], neighbors]
        seen[active[:, None], neighbors] = True
        neighbor_cosines = np.where(
            is_new, np.einsum("qnd,qd->qn", points[neighbors], queries[active]), -np.inf
        )
        all_cosines = np.hstack([cosines[active], neighbor_cosines])
        top_indices = (
            np.arange(len(active))[:, None],
            np.argsort(-all_cosines, kind="stable")[:, :beam_width],
        )
        nodes[active] = np.hstack([nodes[active], neighbors])[top_indices]
        is_open[active] = np.hstack([is_open[active], is_new])[top_indices]
        cosines[active] = all_cosines[top_indices]
    return nodes, np.column_stack(path)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbors by repeatedly taking the nearest remaining candidate.

    Each selection prunes candidates that are ``alpha`` times closer to it than to the node. Other
    candidates closer to it than to the node are considered last, so dense clusters keep outgoing edges.
    """
    rows = np.arange(len(nodes))
    vectors = points[candidates]
    distances = 1 - np.einsum("ncd,nd->nc", vectors, points[nodes])
    is_eligible = (candidates != NO_NODE) & (candidates != nodes[:, None])
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
    neighbors = np.full((len(nodes), degree), NO_NODE)
    costs = distances
    deferred_costs = distances + _MAX_COSINE_DISTANCE
    for slot in range(degree):
        nearest = np.where(is_eligible, costs, np.inf).argmin(axis=1)
        neighbors[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        distances_to_selected = pairwise_distances[rows, nearest]
        is_eligible &= (alpha**2 * distances_to_selected > distances) & (
            candidates != neighbors[:, slot, None]
        )
        costs = np.where(distances_to_selected <= distances, deferred_costs, costs)
    return neighbors


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> np.ndarray:
    """Return a query-by-node mask of the matches found with similarity >= ``min_cosine``, in full precision.

    Run a greedy search from the medoid, then expand breadth-first along edges in both directions
    until no more nodes are found in range. The number of matches per query is unbounded.
    """
    adjacency = np.zeros((len(points), len(points) + 1), bool)
    np.put_along_axis(adjacency, graph, True, axis=1)
    adjacency = adjacency[:, :NO_NODE] | adjacency[:, :NO_NODE].T
    min_traversal_cosine = 1 - _DETOUR_FACTOR * (1 - min_cosine)

    def expand_search(query: np.ndarray, to_visit: np.ndarray) -> np.ndarray:
        cosines = np.full(len(points), -np.inf)
        while len(to_visit):
            cosines[to_visit] = points[to_visit] @ query
            frontier = to_visit[cosines[to_visit] >= min_traversal_cosine]
            to_visit = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (cosines == -np.inf)
            )
        return cosines >= min_cosine

    points_f32 = points.astype(np.float32)
    start = medoid(points)
    matches = []
    for offset in range(0, len(queries), _NODES_PER_BATCH):
        batch = queries[offset : offset + _NODES_PER_BATCH]
        beams, _ = greedy_search(
            points_f32, graph, start, batch.astype(np.float32), beam_width
        )
        matches += [
            expand_search(query, nodes[nodes != NO_NODE])
            for query, nodes in zip(batch, beams, strict=True)
        ]
    return np.array(matches)


def graph_from_edges(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a graph from an edge list, padding rows to the maximum out-degree."""
    return _top_k_per_row(
        sources, targets, -targets, (num_nodes, np.bincount(sources).max(initial=1))
    )


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    """Add edges back to the batch's nodes from their new neighbors, pruning rows that exceed the degree limit."""
    degree = graph.shape[1]
    sources, slots = np.nonzero(graph[batch] != NO_NODE)
    targets, rows = np.unique(graph[batch[sources], slots], return_inverse=True)
    cosines = np.einsum("nd,nd->n", points[batch[sources]], points[targets[rows]])
    reverse_neighbors = _top_k_per_row(
        rows, batch[sources], cosines, (len(targets), degree)
    )
    candidates = np.sort(np.hstack([graph[targets], reverse_neighbors]))[:, ::-1]
    graph[targets] = candidates[:, :degree]
    rows_to_prune = np.flatnonzero(candidates[:, degree] != NO_NODE)
    for offset in range(0, len(rows_to_prune), _NODES_PER_BATCH):
        chunk = rows_to_prune[offset : offset + _NODES_PER_BATCH]
        used_slots = (candidates[chunk] != NO_NODE).any(axis=0)
        graph[targets[chunk]] = robust_prune(
            points, targets[chunk], candidates[chunk][:, used_slots], degree, alpha
        )


def _top_k_per_row(
    rows: np.ndarray, values: np.ndarray, scores: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix of each row's highest-scoring values, padded with ``NO_NODE``."""
    order = np.lexsort((-scores, rows))
    rows, values = rows[order], values[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    matrix = np.full(shape, NO_NODE)
    in_top_k = ranks < shape[1]
    matrix[rows[in_top_k], ranks[in_top_k]] = values[in_top_k]
    return matrix
