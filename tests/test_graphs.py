"""Tests comparing the graph operators with reference traversals in plain Python."""

import random
from collections import Counter

from tablewright.operators.components import connected_components
from tablewright.operators.forest import find_roots, subtree_totals
from tablewright.runtime.session import create_local_dataframe
from tests.support import assert_rows


def parents():
    """Build a parent map with a deep chain, a hub whose parent has no row, and cycles of varying length with tails."""
    parent_map = {0: None} | {node: node - 1 for node in range(1, 70)}
    parent_map |= {100: -1} | {node: 100 for node in range(101, 400)}
    for start, length in [(500, 1), (600, 2), (700, 8), (800, 21)]:
        parent_map |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
        parent_map |= {
            start + length + offset: start + length + offset - 1 for offset in range(5)
        }
    random_ids = dict(
        zip(parent_map, random.Random(5).sample(range(1000), len(parent_map)))
    )
    return {
        random_ids[node]: random_ids.get(parent, parent)
        for node, parent in parent_map.items()
    }


def get_ancestor_path(parent_map, node):
    path = [node]
    while (parent := parent_map.get(path[-1])) is not None and parent not in path:
        path.append(parent)
    return path


def test_find_roots_returns_root_and_depth(spark, at_any_size):
    parent_map = parents()
    expected = []
    for node, parent in parent_map.items():
        path = get_ancestor_path(parent_map, node)
        expected.append(
            (
                node,
                parent,
                *(
                    (path[-1], len(path) - 1)
                    if parent_map.get(path[-1]) is None
                    else (None, None)
                ),
            )
        )
    assert_rows(
        find_roots(
            create_local_dataframe(spark, parent_map.items(), "node int, parent int")
        ),
        expected,
    )


def test_subtree_totals_count_each_node_once(spark, at_any_size):
    parent_map, totals = parents(), Counter()
    for node in parent_map:
        totals.update(dict.fromkeys(get_ancestor_path(parent_map, node), node + 1))
    weighted_df = create_local_dataframe(
        spark,
        [(*edge, edge[0] + 1) for edge in parent_map.items()],
        "node int, parent int, weight int",
    )
    assert_rows(
        subtree_totals(weighted_df, ["weight"]),
        [(node, node + 1, totals[node]) for node in parent_map],
    )


def test_subtree_totals_treat_isolated_cycle_as_one_group(spark, as_if_large):
    cycle_df = create_local_dataframe(
        spark,
        [(node, (node + 1) % 11, 1) for node in range(11)],
        "node int, parent int, one int",
    )
    assert_rows(
        subtree_totals(cycle_df, ["one"]), [(node, 1, 11) for node in range(11)]
    )


def test_connected_components_of_long_chain_hub_and_isolated_nodes(spark, at_any_size):
    chain_edges = [(node, node + 1) for node in range(59)]
    hub_edges = [(1200, node) for node in range(1000, 1400)]
    degenerate_edges = [
        (2000, 2000),
        (2001, None),
        (None, 2002),
        (None, None),
        (2004, 2003),
        (2003, 2004),
    ]
    expected = [(node, 0, 60) for node in range(60)] + [
        (node, 1000, 400) for node in range(1000, 1400)
    ]
    expected += [
        (2000, 2000, 1),
        (2001, 2001, 1),
        (2002, 2002, 1),
        (2003, 2003, 2),
        (2004, 2003, 2),
    ]
    assert_rows(
        connected_components(
            create_local_dataframe(
                spark, chain_edges + hub_edges + degenerate_edges, "a int, b int"
            )
        ),
        expected,
    )
