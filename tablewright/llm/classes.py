"""Group near duplicates into equivalence classes using connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.llm.tasks import map_batches
from tablewright.operators.components import connected_components
from tablewright.runtime.scratch import leaving_only_result

LINKS_PER_TASK = 1_000_000


@leaving_only_result
def link_classes(links: DataFrame) -> DataFrame:
    """Label each ``id`` with the minimum id in its connected component, as ``class_id``.

    ``links`` is a materialized edge list with columns ``a`` and ``b``. Each task contracts its edges into
    star graphs, in chunks that fit comfortably in memory. Spark then merges the stars into components.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows > LINKS_PER_TASK:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    star_edges = map_batches(links.select("a", "b"), contract_edges, "a long, b long")
    return connected_components(star_edges).select(
        col("node").alias("id"), col("component").alias("class_id")
    )


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each id to the minimum id in its connected component within ``edges``."""
    ids, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    return pa.record_batch(
        {"a": ids, "b": ids[_least_connected(len(ids), *endpoints.reshape(2, -1))]}
    )


def _least_connected(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node in ``range(nodes)`` to the minimum node in its component, given edges ``(a[i], b[i])``."""
    roots = np.arange(nodes)
    while (is_unmerged := roots[a] != roots[b]).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
