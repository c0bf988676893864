"""Chow-Liu tree of the strongest statistical dependencies (Chow and Liu, 1968)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rulesift.operators.columns import resolve_columns
from rulesift.operators.pairwise import mutual_information
from rulesift.sources.tables import create_local_table


def build_dependency_tree(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the maximum spanning tree by mutual information as ``col_a, col_b, mutual_info``."""
    column_names = resolve_columns(df, columns)
    weights = mutual_information(df, column_names)
    visited, edges = set(column_names[:1]), []
    while len(visited) < len(column_names):
        crossing_edges = (
            pair for pair in weights if len(visited.intersection(pair)) == 1
        )
        # Round so that floating-point summation order does not affect tie-breaking.
        best_edge = max(crossing_edges, key=lambda pair: round(weights[pair], 10))
        visited.update(best_edge)
        edges.append((*best_edge, weights[best_edge]))
    return create_local_table(
        df.sparkSession, edges, "col_a string, col_b string, mutual_info double"
    )
