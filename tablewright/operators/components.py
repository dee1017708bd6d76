"""Connected components by iterative graph contraction.

Each iteration points every node at its minimum neighbour in a fixed hash order, follows those
pointers for two hops, and relabels the edges with the results. The graph shrinks geometrically,
even along long chains. A high-degree node costs no more than its edges, because neighbours are
aggregated with ``min`` and never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from tablewright.operators.joins import skew_join
from tablewright.runtime.scratch import (
    drop_materialized,
    leaving_only_result,
    materialize,
    materialize_if_needed,
)


@leaving_only_result
def connected_components(pairs: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` (the component's minimum node) and ``component_size``.

    ``pairs`` must have two columns of the same type. A pair containing a null adds no edge, but
    its non-null value still counts as a node.
    """
    pairs = materialize(_to_undirected_edges(pairs.toDF("a", "b")))
    edges = pairs.where(col("a") != col("b"))
    contractions = []
    while not edges.isEmpty():
        min_neighbours = materialize_if_needed(_label_by_min_neighbour(edges))
        labels = materialize(_relabel(min_neighbours, "label", min_neighbours))
        contractions.append(labels)
        relabelled = _relabel(
            _relabel(edges, "a", labels), "b", labels, keys_like=edges
        )
        prev_edges = edges
        edges = materialize(
            _to_undirected_edges(relabelled.where(col("a") != col("b")))
        )
        drop_materialized(prev_edges, min_neighbours)

    members = pairs.where(col("a") == col("b")).toDF("node", "label")
    if contractions:
        # Compose the contractions in reverse, smallest first, so that each is joined only once.
        final_labels = contractions[-1]
        for labels in reversed(contractions[:-1]):
            final_labels = _relabel(labels, "label", final_labels)
        members = materialize(
            final_labels.union(members.join(contractions[0], "node", "left_anti"))
        )
    summary = members.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return skew_join(members, summary, on="label", unique=True).drop("label")


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .dropna()
        .distinct()
    )


def _label_by_min_neighbour(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with the minimum of itself and its neighbours in hash order."""

    def sort_key(endpoint: str) -> Column:
        return struct(xxhash64(endpoint).alias("hash"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("label"))


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(col("node").alias(node_col), col("label").alias("_label"))
    joined_df = skew_join(
        df, lookup_df, on=node_col, how="left", unique=True, keys_like=keys_like
    )
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
