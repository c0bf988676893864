"""Dependency discovery variants: missing values, row error tolerance, segments and keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.concurrency import run_concurrently
from rulesift.dependency import (
    MAX_LHS,
    Dependency,
    generate_candidates,
    compute_minimal_cover,
    filter_minimal,
)
from rulesift.functions.text import quoted
from rulesift.operators.columns import WEIGHT_COL, as_text, deduplicate_with_weights
from rulesift.operators.contingency import (
    count_pairs,
    distinct_rhs_values,
    expand_candidates,
    summarize_groups,
)
from rulesift.operators.rules import prune_implied
from rulesift.operators.sampling import FRACTIONS
from rulesift.operators.scoring import score_groups
from rulesift.operators.skew import prefilter_by_keys
from rulesift.plans.discovery import build_dependency_table
from rulesift.plans.lattice import Lattice
from rulesift.plans.search import CANDIDATES_PER_JOB, SearchContext
from rulesift.sources.scratch import materialize
from rulesift.sources.tables import create_local_table


def discover_ignoring_missing(
    df: DataFrame, columns: Sequence[str] | None = None, max_lhs: int = MAX_LHS
) -> DataFrame:
    """Return ``lhs, rhs, n_rows`` for minimal dependencies, ignoring rows with missing values.

    Each candidate is checked on the rows where all of its columns are populated. ``n_rows`` counts
    those rows, and a candidate with none is rejected.
    """
    with SearchContext(df, columns, max_lhs) as search:

        def validate(candidates: Sequence[Dependency]) -> dict[Dependency, tuple[int]]:
            observations = expand_candidates(
                search.rows, candidates, [WEIGHT_COL], filled_lhs=True
            )
            counts = count_pairs(
                observations.where(F.col("rhs_value") != ""), WEIGHT_COL
            )
            valid_df = score_groups(summarize_groups(counts)).where(F.col("n_off") == 0)
            return {
                candidates[row.cand_id]: (row.n_rows,) for row in valid_df.collect()
            }

        dependencies = search.walk(validate, search.block_screen(skip_missing=True))
    return build_dependency_table(df.sparkSession, dependencies, "n_rows long")


def discover_by_row_error(
    df: DataFrame,
    max_error: float,
    columns: Sequence[str] | None = None,
    max_lhs: int = MAX_LHS,
) -> DataFrame:
    """Return ``lhs, rhs, n_off`` for minimal dependencies with a row error rate <= ``max_error``.

    A sample never has more violating rows than the full table, so candidates that already exceed
    the limit on a sample are pruned before full scoring.
    """
    with SearchContext(df, columns, max_lhs) as search:

        def is_within_tolerance(n_violations: int) -> bool:
            return n_violations / search.total_weight <= max_error

        def prune_by_sample(lattice: Lattice) -> None:
            for batch in batched(lattice.candidates(), CANDIDATES_PER_JOB):
                violations = search.scores(batch, "n_off", sample=FRACTIONS[-1]).items()
                lattice.close(
                    dep for dep, count in violations if not is_within_tolerance(count)
                )

        def validate(candidates: Sequence[Dependency]) -> dict[Dependency, tuple[int]]:
            violations = search.scores(candidates, "n_off").items()
            return {
                dep: (count,) for dep, count in violations if is_within_tolerance(count)
            }

        dependencies = search.walk(
            validate, prune_by_sample if max_error < FRACTIONS[-1] else None
        )
    return build_dependency_table(df.sparkSession, dependencies, "n_off long")


def threshold_sweep(
    df: DataFrame,
    taus: Sequence[float],
    columns: Sequence[str] | None = None,
    max_lhs: int = MAX_LHS,
) -> DataFrame:
    """Return ``tau, lhs, rhs, score`` for the minimal soft dependencies at each threshold.

    A single search is enough: candidates pruned at the strictest threshold or refuted at the
    loosest are excluded at every threshold.
    """
    scores: dict[Dependency, float] = {}
    with SearchContext(df, columns, max_lhs) as search:

        def validate(candidates: Sequence[Dependency]) -> dict[Dependency, float]:
            scores.update(search.scores(candidates))
            return {dep: scores[dep] for dep in candidates if scores[dep] >= max(taus)}

        search.walk(validate, search.small_group_screen(min(taus)))
    rows = [
        (tau, dep.lhs, dep.rhs, scores[dep])
        for tau in taus
        for dep in filter_minimal(
            candidate for candidate, score in scores.items() if score >= tau
        )
        if scores[dep] < 1
    ]
    schema = "tau double, lhs array<string>, rhs string, score double"
    return create_local_table(df.sparkSession, rows, schema)


def discover_keys(
    df: DataFrame, columns: Sequence[str], max_size: int = MAX_LHS
) -> DataFrame:
    """Return ``key_cols, depth`` for minimal subsets of ``columns`` that identify distinct rows.

    A key exists only if rows that match on all of ``columns`` are exact duplicates, so only those
    rows are compared in full. Each deduplicated record gets a surrogate ID, and a key is an LHS
    that determines that ID.
    """
    # The IDs depend on row order, so materialize them to prevent recomputation.
    record_id = F.monotonically_increasing_id()
    records = materialize(
        deduplicate_with_weights(df, columns).withColumn("_record", record_id)
    )
    possible_duplicates = prefilter_by_keys(
        as_text(df), records.where(F.col(WEIGHT_COL) > 1), columns
    )
    keys = {}
    if (
        deduplicate_with_weights(possible_duplicates.distinct(), columns)
        .where(F.col(WEIGHT_COL) > 1)
        .isEmpty()
    ):
        with SearchContext(records, [*columns, "_record"], max_size) as search:
            keys = search.hard(columns=columns, targets=["_record"])
    rows = [(key.lhs, len(key.lhs)) for key in keys]
    return create_local_table(
        df.sparkSession, rows, "key_cols array<string>, depth int"
    )


def discover_per_segment(
    df: DataFrame, segment: str, columns: Sequence[str], max_lhs: int = MAX_LHS
) -> DataFrame:
    """Return ``<segment>, lhs, rhs, holds_overall`` for each segment's minimal exact dependencies.

    There may be many segments, so they are processed together. Distinct values of every column set
    are counted per segment, and a dependency holds where adding its RHS leaves the count unchanged.
    Non-minimal dependencies are pruned on the cluster.
    """
    spark = df.sparkSession
    candidates = generate_candidates(columns, max_lhs)
    column_set_ids: dict[frozenset[str], int] = {}
    id_mapping = [
        (column_set_ids.setdefault(frozenset(cols), len(column_set_ids)), cand_id)
        for cand_id, dep in enumerate(candidates)
        for cols in (dep.lhs, dep.columns)
    ]
    deps_to_count = [
        Dependency((segment, *others), last)
        for *others, last in map(sorted, column_set_ids)
    ]
    with SearchContext(df, [segment, *columns], max_lhs) as search:
        global_deps = search.hard(columns=columns)
        valid_df = materialize(
            distinct_rhs_values(search.rows, deps_to_count)
            .groupBy(F.col("cand_id").alias("set_id"), F.col("x1").alias("_segment"))
            .count()
            .join(
                F.broadcast(
                    create_local_table(spark, id_mapping, "set_id long, cand_id long")
                ),
                "set_id",
            )
            .groupBy("cand_id", "_segment")
            .agg((F.min("count") == F.max("count")).alias("holds"))
            .where("holds")
        )
    metadata = {
        dep: (cand_id, any(rule.implies(dep) for rule in global_deps))
        for cand_id, dep in enumerate(candidates)
    }
    candidates_df = build_dependency_table(
        spark, metadata, "cand_id long, holds_overall boolean"
    )
    deps_df = valid_df.join(F.broadcast(candidates_df), "cand_id")
    minimal_df = prune_implied(deps_df, deps_df, within=["_segment"], strictly=True)
    return minimal_df.selectExpr(
        f"_segment AS {quoted(segment)}", "lhs", "rhs", "holds_overall"
    )


def rank_by_redundancy(
    df: DataFrame, columns: Sequence[str] | None = None, max_lhs: int = MAX_LHS
) -> DataFrame:
    """Return ``lhs, rhs, n_redundant, dep_rank`` for the minimal exact dependencies.

    An RHS value is redundant if an earlier row in its group determines it. Dependencies that hold
    only because their LHS is nearly unique have few redundant values and rank last.
    """
    with SearchContext(df, columns, max_lhs) as search:
        group_counts = search.hard()
    sorted_counts = sorted(group_counts.values())
    metrics = {
        dep: (search.total_weight - n_groups, sorted_counts.index(n_groups) + 1)
        for dep, n_groups in group_counts.items()
    }
    return build_dependency_table(
        df.sparkSession, metrics, "n_redundant long, dep_rank int"
    )


def reduce_to_cover(
    df: DataFrame, columns: Sequence[str] | None = None, max_lhs: int = MAX_LHS
) -> DataFrame:
    """Return ``lhs, rhs, in_cover`` for minimal exact dependencies, flagging a minimal cover."""
    with SearchContext(df, columns, max_lhs) as search:
        dependencies = search.hard()
    cover = compute_minimal_cover(dependencies)
    cover_flags = {dep: (dep in cover,) for dep in dependencies}
    return build_dependency_table(df.sparkSession, cover_flags, "in_cover boolean")


def compare_dependencies(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] | None = None,
    max_lhs: int = MAX_LHS,
) -> DataFrame:
    """Return ``lhs, rhs, status`` for each minimal exact dependency: 'kept', 'lost' or 'gained'."""

    def find_dependencies(df: DataFrame) -> set[Dependency]:
        with SearchContext(df, columns or old.columns, max_lhs) as search:
            return set(search.hard())

    before, after = run_concurrently(
        old.sparkSession,
        [partial(find_dependencies, old), partial(find_dependencies, new)],
    )
    by_status = {
        "kept": before & after,
        "lost": before - after,
        "gained": after - before,
    }
    statuses = {
        dep: (status,) for status, deps in by_status.items() for dep in sorted(deps)
    }
    return build_dependency_table(old.sparkSession, statuses, "status string")
