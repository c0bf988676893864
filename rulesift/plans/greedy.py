"""Find determinants of a column by greedily adding the column that removes the most violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rulesift.dependency import MAX_LHS, Dependency
from rulesift.plans.search import SearchContext
from rulesift.sources.tables import create_local_table


def _list_candidate_extensions(
    current: Dependency, columns: Sequence[str]
) -> list[Dependency]:
    """List ``current`` first, so it wins ties, followed by its LHS extensions in column order."""
    unused = (name for name in columns if name not in current.columns)
    return [
        current,
        *(Dependency((*current.lhs, name), current.rhs) for name in unused),
    ]


def greedy_determinants(
    df: DataFrame,
    targets: Sequence[str],
    columns: Sequence[str],
    max_steps: int = MAX_LHS,
) -> DataFrame:
    """Return each target's selected columns, in order, as ``rhs, round_no, added_col, n_off``.

    ``n_off`` counts the rows that differ from their group's majority after the column is added.
    Ties go to the leftmost column, and a target is finished when no column lowers its count. Each
    step scores the candidates of all targets together, so that they share their groupings.
    """
    steps = []
    with SearchContext(df, list(dict.fromkeys([*columns, *targets]))) as search:
        active_deps = [Dependency((), target) for target in targets if search.n_rows]
        while active_deps:
            extensions = {
                current: _list_candidate_extensions(current, columns)
                for current in active_deps
            }
            violation_counts = search.scores(
                [dep for candidates in extensions.values() for dep in candidates],
                "n_off",
            )
            active_deps = []
            for current, candidates in extensions.items():
                best = min(candidates, key=violation_counts.get)
                if best == current:
                    continue
                steps.append(
                    (best.rhs, len(best.lhs), best.lhs[-1], violation_counts[best])
                )
                if violation_counts[best] and len(best.lhs) < max_steps:
                    active_deps.append(best)
    schema = "rhs string, round_no int, added_col string, n_off long"
    return create_local_table(df.sparkSession, steps, schema)
