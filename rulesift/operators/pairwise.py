"""Metrics for all column pairs. Each row is shuffled once per non-constant column, not per pair."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Dependency
from rulesift.operators.blocks import EncodedTable
from rulesift.operators.cells import column_name_at
from rulesift.operators.columns import resolve_columns
from rulesift.operators.shapes import group_shapes, score_shapes
from rulesift.sources.tables import repartition_small_input


def dependency_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``lhs, rhs, p_min, p_peak, agreement`` for every ordered pair of distinct columns.

    ``agreement`` is the fraction of rows that have their group's majority value.
    """
    col_names = resolve_columns(df, columns)
    candidates_by_id = {
        i * len(col_names) + j: Dependency(col_names[i], col_names[j])
        for i, j in permutations(range(len(col_names)), 2)
    }
    return (
        score_shapes(
            group_shapes(
                EncodedTable.of(repartition_small_input(df), col_names),
                candidates_by_id,
            )
        )
        .selectExpr(
            f"int(cand_id DIV {len(col_names)}) AS lhs",
            f"int(cand_id % {len(col_names)}) AS rhs",
            *("p_min", "p_peak", "(n_rows - n_off) / n_rows AS agreement"),
        )
        .withColumns(
            {
                "lhs": column_name_at(col_names, "lhs"),
                "rhs": column_name_at(col_names, "rhs"),
            }
        )
    )


def mutual_information(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[tuple[str, str], float]:
    """Compute mutual information in bits per column pair; exactly 0 if either is constant."""
    col_names = resolve_columns(df, columns)
    encoded = EncodedTable.of(repartition_small_input(df), col_names)
    pair_candidates = {
        pair: Dependency(*encoded.side(pair)) for pair in combinations(col_names, 2)
    }
    # A column's marginal entropy is its conditional entropy given an empty LHS.
    candidates = [
        *(Dependency((), name) for name in col_names),
        *pair_candidates.values(),
    ]
    entropy_df = (
        group_shapes(encoded, candidates)
        .groupBy("cand_id")
        .agg(F.sum("bits") / F.sum(F.col("n_groups") * F.col("n_group")))
    )
    entropy = {candidates[cand_id]: bits for cand_id, bits in entropy_df.collect()}
    marginal = {name: entropy.get(Dependency((), name), 0.0) for name in col_names}
    return {
        (a, b): (
            max(0.0, marginal[candidate.rhs] - entropy[candidate])
            if marginal[a] and marginal[b]
            else 0.0
        )
        for (a, b), candidate in pair_candidates.items()
    }
