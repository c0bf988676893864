"""Resumable discovery of exact dependencies, checkpointed after each depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rulesift.dependency import MAX_LHS, Dependency
from rulesift.plans.search import SearchContext
from rulesift.sources.tables import create_local_table
from rulesift.sources.versioned import VersionedTable

_DEPTH_CHECKPOINT_SCHEMA = (
    "depth int, run_no int, found array<struct<lhs: array<string>, rhs: string>>"
)


def discover_resumably(
    df: DataFrame,
    checkpoint_path: str,
    columns: Sequence[str] | None = None,
    max_lhs: int = MAX_LHS,
    stop_after: int | None = None,
) -> DataFrame:
    """Search the depths not yet checkpointed, up to ``stop_after``, and return all stored results.

    The result has columns ``lhs, rhs, depth, run_no``; runs that write a checkpoint are numbered
    from 1. Each depth is checkpointed on completion, even if it found nothing. ``checkpoint_path``
    is tied to one search: different columns raise ValueError, and the input rows must not change
    between runs.
    """
    spark = df.sparkSession
    search = SearchContext(df, columns, max_lhs)
    checkpoint_table = VersionedTable(
        spark, checkpoint_path, f"{_DEPTH_CHECKPOINT_SCHEMA}, searched array<string>"
    )
    checkpoints = checkpoint_table.read().collect()
    if any(checkpoint.searched != search.columns for checkpoint in checkpoints):
        raise ValueError(f"{checkpoint_path} holds a search of other columns")

    known = [Dependency(*dep) for checkpoint in checkpoints for dep in checkpoint.found]
    run_no = 1 + max((checkpoint.run_no for checkpoint in checkpoints), default=0)
    pending_depths = [
        depth
        for depth in search.depths[:stop_after]
        if depth not in checkpoint_table.versions
    ]
    if pending_depths:
        with search:
            for depth in pending_depths:
                found = search.hard(known, depths=[depth])
                row = (
                    depth,
                    run_no,
                    [(dep.lhs, dep.rhs) for dep in found],
                    search.columns,
                )
                checkpoint_table.append(
                    create_local_table(spark, [row], checkpoint_table.schema), depth
                )
                known += found
    return checkpoint_table.read().selectExpr("inline(found)", "depth", "run_no")
