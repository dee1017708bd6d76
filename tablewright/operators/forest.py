"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Both operators take one row per ``node`` with its ``parent`` (null for a root) and use pointer
jumping: each pass at least doubles the distance covered, so the number of passes is logarithmic in
the depth. No pass enumerates a node's ancestors or descendants, and each is materialized to
shared storage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    posexplode,
    when,
)

from tablewright.functions.nulls import all_not_null
from tablewright.operators.joins import skew_join
from tablewright.operators.stack import union_all
from tablewright.runtime.scratch import leaving_only_result, materialize
from tablewright.runtime.sizes import fits_broadcast

_BROADCAST_HOPS = 7


@leaving_only_result
def find_roots(links: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth``; both are null if its parent chain reaches a cycle.

    A chain ends at a node without a parent, or at a parent that has no row of its own.
    """
    pointers = materialize(
        links.select(
            "node",
            "parent",
            coalesce("parent", "node").alias("ahead"),
            col("parent").isNotNull().cast("bigint").alias("depth"),
            col("parent").isNull().alias("arrived"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    prev_unresolved_count = None
    # Every unresolved acyclic chain resolves its topmost node in the next pass, so no progress means only cycles remain.
    while (unresolved_count := pointers.where(~col("arrived")).count()) not in (
        0,
        prev_unresolved_count,
    ):
        prev_unresolved_count = unresolved_count
        all_pointers = union_all([*resolved_dfs, pointers])
        resolved_dfs.append(pointers.where("arrived"))
        pointers = materialize(
            _advance_pointers(pointers.where(~col("arrived")), all_pointers)
        )
    is_resolved = col("arrived")
    return union_all([*resolved_dfs, pointers]).select(
        "node",
        "parent",
        when(is_resolved, col("ahead")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


@leaving_only_result
def subtree_totals(links: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its amounts and their subtree sums as ``total_<amount>``.

    A subtree includes the node itself. Every node in a cycle gets the sum over the cycle and all
    nodes that lead into it, each counted once.
    """
    totals = [f"total_{amount}" for amount in amounts]
    output_cols = ["node", *amounts, *totals]
    initial_df = links.withColumns(
        {total: col(amount) for amount, total in zip(amounts, totals)}
    )
    active_df = materialize(
        initial_df.select(
            *output_cols, col("parent").alias("ahead"), col("node").alias("least")
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        state_df = materialize(_propagate_totals(active_df, amounts, totals))
        is_resolved = col("ahead").isNull() & ~col("received")
        resolved_dfs.append(state_df.where(is_resolved).select(output_cols))
        active_df = state_df.where(~is_resolved)
        receivers = state_df.where("received")
        receiver_count, target_count, relabelled_count = receivers.agg(
            count("*"), count_distinct("ahead"), count_if("relabelled")
        ).first()
        # Nodes that receive totals point to nodes that also do. Once that mapping is one-to-one, only cycles remain.
        if receiver_count == target_count and not relabelled_count:
            break
    if receiver_count:
        resolved_dfs.append(active_df.where(~col("received")).select(output_cols))
        resolved_dfs.append(
            _compute_cycle_totals(active_df, receivers, amounts, totals).select(
                output_cols
            )
        )
    return union_all(resolved_dfs)


def _hops_per_pass(pointers: DataFrame) -> int:
    """Return the number of hops per pass. Extra hops need no shuffle when the pointers can be broadcast."""
    return _BROADCAST_HOPS if fits_broadcast(pointers) else 1


def _advance_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    next_hops = all_pointers.selectExpr(
        "node AS ahead", "ahead AS further", "depth AS steps", "arrived AS ends"
    )
    for _ in range(_hops_per_pass(next_hops)):
        pointers = skew_join(
            pointers, next_hops, on="ahead", how="left", unique=True
        ).selectExpr(
            "node",
            "parent",
            "coalesce(further, ahead) AS ahead",
            "depth + coalesce(steps, 0) AS depth",
            "coalesce(ends, true) AS arrived",
        )
    return pointers


def _propagate_totals(
    active_df: DataFrame, amounts: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Run one pass: add each node's totals to the ancestors it hops to, then advance its pointer past them.

    Invariant: a node that points ``d`` levels up holds the totals of all nodes fewer than ``d``
    levels below it, and ``least`` holds the minimum node on the path to its target.
    """
    next_hops = active_df.selectExpr(
        "node AS ahead", "ahead AS further", "least AS least_further"
    )
    paths = active_df.select(
        "node", *amounts, *totals, "ahead", "least", col("least").alias("least_before")
    )
    hop_cols = [f"stop_{hop}" for hop in range(_hops_per_pass(next_hops))]
    for hop_col in hop_cols:
        updates = {
            hop_col: col("ahead"),
            "ahead": col("further"),
            "least": least("least", "least_further"),
        }
        paths = skew_join(paths, next_hops, on="ahead", how="left", unique=True)
        paths = paths.withColumns(updates).drop("further", "least_further")

    def get_own_value(value: Column) -> Column:
        return F.max(when(col("hop") == 0, value))

    messages = paths.select(
        "*", posexplode(array("node", *hop_cols)).alias("hop", "receiver")
    )
    aggregated_df = (
        messages.where(all_not_null("receiver"))
        .groupBy(col("receiver").alias("node"))
        .agg(
            *(
                get_own_value(col(name)).alias(name)
                for name in [*amounts, "ahead", "least"]
            ),
            *(F.sum(total).alias(total) for total in totals),
            get_own_value(col("least") != col("least_before")).alias("relabelled"),
            (F.max("hop") > 0).alias("received"),
        )
    )
    return aggregated_df.where(all_not_null("least"))


def _compute_cycle_totals(
    active_df: DataFrame,
    cycle_nodes: DataFrame,
    amounts: Sequence[str],
    totals: Sequence[str],
) -> DataFrame:
    """Return each cycle node with the sums over all nodes in or leading into its cycle."""
    target_totals = active_df.groupBy(col("ahead").alias("node")).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    cycle_totals = (
        target_totals.join(cycle_nodes.select("node", "least"), "node")
        .groupBy("least")
        .agg(*(F.sum(amount).alias(total) for amount, total in zip(amounts, totals)))
    )
    return skew_join(
        cycle_nodes.select("node", "least", *amounts),
        cycle_totals,
        on="least",
        unique=True,
    )
