"""Verify thousands of exact candidates on all rows, with one shuffle per shared column.

Rows with the same LHS values also match on its highest-cardinality column, the *pivot*. Once rows
are partitioned into blocks by that column, a task can verify all of the pivot's candidates in
memory. Rows whose value is too frequent to fit in a block are partitioned by the next column; see
:mod:`rulesift.operators.blocks`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Dependency, get_candidate_columns
from rulesift.operators.blocks import (
    ROWS_PER_BLOCK,
    Block,
    EncodedTable,
    Groups,
    Sides,
    to_list_array,
    can_contain_groups,
)

# With at least this many candidates, one block per pivot prunes enough to justify an extra scan.
_CANDIDATES_PER_TRIAL = 64

# For each trial: (blocks sampled per pivot, block count a table must exceed for the trial to run).
_TRIALS = ((1, 1), (8, 20))


def verify_by_pivots(
    rows: DataFrame,
    n_rows: int,
    candidates: Sequence[Dependency],
    encoded: EncodedTable | None = None,
) -> dict[Dependency, int]:
    """Return the candidates that hold on all ``n_rows`` of ``rows``, with their group counts.

    Pass ``encoded`` if the rows are already encoded, to avoid counting their values again.
    """
    valid_deps = dict.fromkeys(candidates, 0)
    if not n_rows or not valid_deps:
        return valid_deps
    table = encoded or EncodedTable.of(
        rows, get_candidate_columns(candidates), ROWS_PER_BLOCK
    )
    for n_trial_blocks, block_threshold in _TRIALS:
        if (
            len(valid_deps) >= _CANDIDATES_PER_TRIAL
            and n_rows > block_threshold * table.rows_per_block
        ):
            valid_deps = _filter_valid_candidates(
                table, valid_deps, partial(_verify_in_blocks, trial=n_trial_blocks)
            )
    # Violations missed by screening are usually in small groups, so check blocks before runs.
    rare_group_counts = _filter_valid_candidates(table, valid_deps, _verify_in_blocks)
    return {
        dep: rare_group_counts[dep] + n
        for dep, n in _filter_valid_candidates(
            table, rare_group_counts, _verify_in_runs
        ).items()
    }


def _filter_valid_candidates(
    table: EncodedTable,
    candidates: Collection[Dependency],
    verify: Callable[[EncodedTable, Sides], DataFrame],
) -> dict[Dependency, int]:
    """Return the candidates that hold in every group ``verify`` checks, with the group count."""
    if not candidates:
        return {}
    rhs_by_lhs = _group_rhs_by_lhs(table, candidates)
    get_side = cache(table.side)
    grouped_results = verify(table, rhs_by_lhs).groupBy("side", "pos")
    sides, group_counts = list(rhs_by_lhs), {}
    for lhs_id, pos, n_groups in grouped_results.agg(
        F.when(F.bool_and("holds"), F.sum("n"))
    ).collect():
        group_counts[sides[lhs_id], rhs_by_lhs[sides[lhs_id]][pos]] = n_groups
    counts_by_dep = {
        dep: group_counts.get((get_side(dep.lhs), dep.rhs), 0) for dep in candidates
    }
    return {
        dep: n_groups for dep, n_groups in counts_by_dep.items() if n_groups is not None
    }


def _group_rhs_by_lhs(table: EncodedTable, candidates: Iterable[Dependency]) -> Sides:
    """Group RHS columns by LHS, sorted so that keys with a common prefix are adjacent."""
    rhs_by_lhs = defaultdict(set)
    get_side = cache(table.side)
    for dep in candidates:
        rhs_by_lhs[get_side(dep.lhs)].add(dep.rhs)
    return {lhs: sorted(rhs_by_lhs[lhs]) for lhs in sorted(rhs_by_lhs)}


def _varies_within_groups(block: Block, groups: Groups, name: str) -> bool:
    values = block.cells[name]
    return bool(
        (groups.own(values) != values.take(groups.leaders).take(groups.ids)).any()
    )


def _verify_in_runs(table: EncodedTable, rights: Sides) -> DataFrame:
    """Return ``side, pos, holds, n`` for groups of frequent values, each emitted once per run."""
    eligible = {
        lhs: rhs_cols
        for lhs, rhs_cols in rights.items()
        if can_contain_groups(table.codings.value, None, lhs)
    }
    # Each task gets its own copy and skips an LHS once it has refuted all of its candidates.
    active_lhs = set(eligible)

    def summarize_run(run: Block) -> Iterator[dict]:
        for lhs_id, (lhs, rhs_cols) in enumerate(rights.items()):
            if lhs in active_lhs and (groups := run.groups(lhs)).count:
                violated, row_indices = [
                    _varies_within_groups(run, groups, name) for name in rhs_cols
                ], groups.leaders
                if all(violated):
                    active_lhs.remove(lhs)
                    row_indices = row_indices[:1]
                values = to_list_array(
                    [run.cells[name][row_indices] for name in rhs_cols],
                    unknown=violated,
                )
                yield {
                    "side": lhs_id,
                    "key": run.keys(lhs, row_indices),
                    "rights": values,
                }

    return (
        table.map_runs(
            eligible, summarize_run, "side int, key binary, rights array<long>"
        )
        .distinct()
        .select("side", "key", F.posexplode("rights"))
        .groupBy("side", "key", "pos")
        .agg(F.expr("count(col) = count(*) AND min(col) = max(col)").alias("holds"))
        .withColumn("n", F.lit(1))
    )


def _verify_in_blocks(table: EncodedTable, rights: Sides, trial: int = 0) -> DataFrame:
    """Return ``side, pos, holds, n`` for each block, where ``n`` is its group count."""
    # Each task gets its own copy and skips candidates refuted by one of its earlier blocks.
    active_rhs = {lhs: set(rhs_cols) for lhs, rhs_cols in rights.items()}

    def verify_block(block: Block) -> Iterator[dict]:
        for lhs_id, (lhs, rhs_cols) in enumerate(rights.items()):
            if active_rhs[lhs] and can_contain_groups(block.codings, block.pivot, lhs):
                groups = block.groups(lhs, drop_alone=True)
                active_rhs[lhs] = {
                    name
                    for name in active_rhs[lhs]
                    if not _varies_within_groups(block, groups, name)
                }
                is_valid = [name in active_rhs[lhs] for name in rhs_cols]
                yield {
                    "side": lhs_id,
                    "verdicts": is_valid,
                    "n": groups.count + groups.n_alone,
                }

    schema = "side int, verdicts array<boolean>, n long"
    results_df = table.map_blocks(rights, verify_block, schema, trial=trial)
    return results_df.selectExpr("side", "posexplode(verdicts) AS (pos, holds)", "n")
