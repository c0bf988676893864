"""Discover minimal hard, soft and delta dependencies.

All four searches return ``kind, lhs, rhs, depth, score, max_dist``. ``score`` is 1 for a hard
dependency and null for a delta one; ``max_dist`` is 0 for a hard one and null for a soft one.
``columns`` restricts the search, and ``max_lhs=None`` removes the limit on LHS size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rulesift.concurrency import run_concurrently
from rulesift.dependency import DELTA, MAX_LHS, TAU, Dependency
from rulesift.operators.columns import first_columns
from rulesift.operators.sampling import limit_rows
from rulesift.operators.scoring import broken_candidates
from rulesift.plans.search import SearchContext
from rulesift.sources.scratch import materialize_as_parquet
from rulesift.sources.tables import create_local_table, write_report
from rulesift.sources.tsv import scan_tsv

FINDINGS_SCHEMA = (
    "kind string, lhs array<string>, rhs string, depth int, score double, max_dist int"
)


def build_dependency_table(
    spark: SparkSession, field_values: Mapping[Dependency, Sequence], fields: str
) -> DataFrame:
    """Build a ``lhs, rhs, <fields>`` table with one row per dependency."""
    rows = [(dep.lhs, dep.rhs, *values) for dep, values in field_values.items()]
    return create_local_table(spark, rows, f"lhs array<string>, rhs string, {fields}")


def _build_findings_table(
    spark: SparkSession,
    hard: Iterable[Dependency] = (),
    soft: Mapping[Dependency, float] | None = None,
    delta: Mapping[Dependency, int] | None = None,
) -> DataFrame:
    findings = [
        *(("hard", dep, 1.0, 0) for dep in hard),
        *(("soft", dep, score, None) for dep, score in (soft or {}).items()),
        *(("delta", dep, None, distance) for dep, distance in (delta or {}).items()),
    ]
    rows = [
        (kind, dep.lhs, dep.rhs, len(dep.lhs), *metrics)
        for kind, dep, *metrics in findings
    ]
    return create_local_table(spark, rows, FINDINGS_SCHEMA)


def discover_hard(
    df: DataFrame, columns: Sequence[str] | None = None, max_lhs: int | None = MAX_LHS
) -> DataFrame:
    """Find the minimal dependencies for which every LHS group has a single RHS value."""
    return discover_all(df, hard=True, columns=columns, max_lhs=max_lhs)


def discover_soft(
    df: DataFrame,
    tau: float = TAU,
    score: str = "p_min",
    known: Iterable[Dependency] = (),
    columns: Sequence[str] | None = None,
    max_lhs: int | None = MAX_LHS,
) -> DataFrame:
    """Find the minimal dependencies with ``tau <= score < 1`` that are not implied by ``known``.

    ``score`` is 'p_min' or 'p_peak'; see :func:`~rulesift.operators.scoring.soft_scores`.
    """
    with SearchContext(df, columns, max_lhs) as search:
        return _build_findings_table(
            df.sparkSession, soft=search.soft(tau, score, known)
        )


def discover_delta(
    df: DataFrame,
    delta: int = DELTA,
    known: Iterable[Dependency] = (),
    columns: Sequence[str] | None = None,
    max_lhs: int | None = MAX_LHS,
) -> DataFrame:
    """Find minimal dependencies that hold within ``delta`` edits and are not implied by ``known``.

    These are the metric dependencies of Koudas et al. (2009). Exact ones hold with distance 0.
    """
    with SearchContext(df, columns, max_lhs) as search:
        return _build_findings_table(df.sparkSession, delta=search.delta(delta, known))


def discover_all(
    df: DataFrame,
    hard: bool = False,
    tau: float | None = None,
    delta: int | None = None,
    score: str = "p_min",
    columns: Sequence[str] | None = None,
    max_lhs: int | None = MAX_LHS,
) -> DataFrame:
    """Run any combination of the hard, soft and delta searches, reading the table once.

    Hard findings prune the other two searches; soft and delta findings don't prune each other.
    """
    with SearchContext(df, columns, max_lhs) as search:
        hard_deps = search.hard() if hard else {}
        tasks = {}
        if tau is not None:
            tasks["soft"] = partial(search.soft, tau, score, hard_deps)
        # At distance 0 the delta search would only repeat the hard search.
        if delta is not None and not (hard and delta == 0):
            tasks["delta"] = partial(search.delta, delta, hard_deps)
        results = run_concurrently(df.sparkSession, tasks.values())
    return _build_findings_table(
        df.sparkSession, hard_deps, **dict(zip(tasks, results, strict=True))
    )


def load_table(
    spark: SparkSession,
    path: str,
    n_columns: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Load the first ``n_columns`` columns and ``n_rows`` data rows at ``path`` (default: all)."""
    if n_rows is None:
        table = scan_tsv(spark, path)
    else:
        numbered_rows = scan_tsv(spark, path, carry=["line_id"])
        table = limit_rows(numbered_rows, n_rows, order_by="line_id").drop("line_id")
    return table if n_columns is None else first_columns(table, n_columns)


def discover_file(
    spark: SparkSession,
    path: str,
    n_columns: int | None = 5,
    n_rows: int | None = None,
    hard: bool = True,
    tau: float | None = None,
    delta: int | None = 0,
    score: str = "p_min",
    report: str | None = None,
) -> DataFrame:
    """Discover dependencies in a TSV file, a directory of TSV files or a table of lines.

    If ``report`` is set, the result is also written to that path.
    """
    findings = discover_all(
        load_table(spark, path, n_columns, n_rows), hard, tau, delta, score
    )
    return findings if report is None else write_report(findings.coalesce(1), report)


def trial_run(spark: SparkSession, path: str, n_columns: int, n_rows: int) -> DataFrame:
    """Discover hard dependencies in the first ``n_rows`` rows and validate them on the full file.

    Returns ``lhs, rhs, depth, holds_on_all``, where ``holds_on_all`` is the validation result.
    """
    with SearchContext(load_table(spark, path, n_columns, n_rows)) as search:
        sample_deps = list(search.hard())
    full_df = load_table(spark, path, n_columns)
    violated_ids = (
        broken_candidates(materialize_as_parquet(full_df, "parsed"), sample_deps)
        if sample_deps
        else set()
    )
    field_values = {
        dep: (len(dep.lhs), cand_id not in violated_ids)
        for cand_id, dep in enumerate(sample_deps)
    }
    return build_dependency_table(
        spark, field_values, "depth int, holds_on_all boolean"
    )
