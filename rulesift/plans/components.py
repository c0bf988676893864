"""Connected components by alternating star contractions (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, the number of edges never
increases, and no step collects all of a node's neighbours in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.operators.skew import lookup_join
from rulesift.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    return edges.selectExpr(*within, "stack(2, high, low, low, high) AS (node, other)")


def _with_min_neighbour(directed_edges: DataFrame, within: Sequence[str]) -> DataFrame:
    join_keys = [*within, "node"]
    min_neighbours = directed_edges.groupBy(*join_keys).agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return lookup_join(directed_edges, min_neighbours, join_keys)


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = _with_min_neighbour(_symmetrize_edges(edges, within), within)
    return directed_edges.where("other > node").selectExpr(
        *within, "other AS high", "least AS low"
    )


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    descending_edges = edges.selectExpr(*within, "high AS node", "low AS other")
    directed_edges = _with_min_neighbour(descending_edges, within)
    return directed_edges.selectExpr(
        *within, "if(other = least, node, other) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame, within: Sequence[str]) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbours."""
    edges_by_node = _symmetrize_edges(edges, within).groupBy(*within, "node")
    violation_flags = edges_by_node.agg(
        F.expr("count(*) > 1 AND bool_or(other < node)").alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()


def connected_components(
    input_edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``<within>, node, root`` per connected node; ``root`` is its component's minimum.

    ``input_edges`` has node columns ``a`` and ``b`` of any orderable type. Rows that differ in the
    ``within`` columns belong to separate graphs. Self-loops are ignored.
    """
    non_loop_edges = input_edges.where("a != b")
    edges = non_loop_edges.selectExpr(
        *within, "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for step in cycle([_large_star, _small_star]):
        edges = materialize(edges.distinct())
        if _is_star_forest(edges, within):
            break
        edges = step(edges, within)
    return edges.selectExpr(
        *within, "stack(2, high, low) AS node", "low AS root"
    ).distinct()
