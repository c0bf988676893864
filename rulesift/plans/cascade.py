"""Prune candidates using progressively larger samples.

Two rows that violate a hard or delta dependency in a sample also violate it in the full table, so
a refuted candidate can be pruned. The converse is false: the rest must be validated on all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import (
    MAX_LHS,
    Candidates,
    generate_candidates,
    get_candidate_columns,
    index_candidates,
)
from rulesift.operators.columns import as_text
from rulesift.operators.sampling import FRACTIONS, SEED, nested_samples
from rulesift.operators.scoring import broken_candidates
from rulesift.sources.scratch import materialize
from rulesift.sources.tables import create_local_table, repartition_small_input


@dataclass(frozen=True)
class _CascadeResult:
    """The row count of each sample, and the stage at which each failing candidate was refuted.

    Stages are numbered from 1. The stage after the last sample is the full table.
    """

    sample_sizes: list[int]
    refuted_in: dict[int, int]


def _run_cascade(
    df: DataFrame,
    candidates: Candidates,
    fractions: Sequence[float],
    delta: int,
    seed: int,
    key: str | None,
) -> _CascadeResult:
    remaining = index_candidates(candidates)
    sampled = nested_samples(df, fractions, seed, key, stage="_stage")
    samples = materialize(
        repartition_small_input(
            as_text(sampled, get_candidate_columns(remaining), carry=["_stage"])
        )
    )
    new_row_counts = dict(samples.groupBy("_stage").count().collect())
    sample_sizes = list(
        accumulate(new_row_counts.get(stage + 1, 0) for stage in range(len(fractions)))
    )

    refuted_in: dict[int, int] = {}
    for stage in [*sorted(new_row_counts), len(fractions) + 1]:
        if not remaining:
            break
        if stage > len(fractions):
            stage_df = repartition_small_input(df)
        else:
            stage_df = samples.where(F.col("_stage") <= stage)
        for cand_id in broken_candidates(stage_df, remaining, delta):
            refuted_in[cand_id] = stage
            del remaining[cand_id]
    return _CascadeResult(sample_sizes, refuted_in)


def sample_cascade(
    df: DataFrame,
    candidates: Candidates,
    fractions: Sequence[float] = FRACTIONS,
    delta: int = 0,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Validate candidates on samples, then on all rows, returning ``cand_id, refuted_at, holds``.

    ``delta`` is the maximum edit distance allowed. ``refuted_at`` is the first sample fraction that
    refutes the candidate, or null if it holds or only the full table refutes it. Empty samples are
    skipped.
    """
    candidates_by_id = index_candidates(candidates)
    refuted_in = _run_cascade(
        df, candidates_by_id, fractions, delta, seed, key
    ).refuted_in
    fraction_by_stage = dict(enumerate(fractions, 1))
    rows = [
        (
            cand_id,
            fraction_by_stage.get(refuted_in.get(cand_id)),
            cand_id not in refuted_in,
        )
        for cand_id in candidates_by_id
    ]
    return create_local_table(
        df.sparkSession, rows, "cand_id long, refuted_at double, holds boolean"
    )


def sample_false_discoveries(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float] = FRACTIONS,
    seed: int = SEED,
    key: str | None = None,
    max_lhs: int = MAX_LHS,
) -> DataFrame:
    """Count false positives per sample, returning ``stage, n_sampled, n_holding, n_false``.

    Of all candidates over ``columns``, ``n_holding`` hold on the sample and ``n_false`` of those
    fail on the full table.
    """
    candidates = generate_candidates(columns, max_lhs)
    result = _run_cascade(df, candidates, fractions, 0, seed, key)
    n_true = len(candidates) - len(result.refuted_in)
    rows = []
    for stage, n_sampled in enumerate(result.sample_sizes, 1):
        n_false = sum(
            refuted_stage > stage for refuted_stage in result.refuted_in.values()
        )
        rows.append((stage, n_sampled, n_true + n_false, n_false))
    schema = "stage int, n_sampled long, n_holding long, n_false long"
    return create_local_table(df.sparkSession, rows, schema)
