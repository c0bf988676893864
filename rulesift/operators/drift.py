"""Drift detection between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Candidates, index_candidates
from rulesift.operators.columns import resolve_columns
from rulesift.operators.profiling import sum_per_column, value_counts
from rulesift.operators.scoring import soft_scores
from rulesift.sources.tables import create_local_table


def profile_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Measure distribution drift per column as ``col_name, n_added, n_removed, distance``.

    ``distance`` is the total variation distance between the two distributions, from 0 to 1. It is
    null if either table is empty.
    """
    col_names = resolve_columns(old_df, columns)
    old_counts = value_counts(old_df, col_names).selectExpr(
        "place", "value", "n_rows AS n_old", "0L AS n_new"
    )
    new_counts = value_counts(new_df, col_names).selectExpr(
        "place", "value", "0L AS n_old", "n_rows AS n_new"
    )
    counts = (
        old_counts.union(new_counts)
        .groupBy("place", "value")
        .agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
    )
    column_totals = counts.groupBy("place").agg(
        F.sum("n_old").alias("all_old"), F.sum("n_new").alias("all_new")
    )
    frequency_diff = F.abs(
        F.try_divide("n_old", "all_old") - F.try_divide("n_new", "all_new")
    )
    value_metrics = counts.join(F.broadcast(column_totals), "place").select(
        "place",
        (F.col("n_old") == 0).cast("int").alias("n_added"),
        (F.col("n_new") == 0).cast("int").alias("n_removed"),
        (frequency_diff / 2).alias("distance"),
        frequency_diff.isNotNull().cast("int").alias("n_compared"),
    )
    distance = F.when(F.col("n_compared") > 0, F.col("distance"))
    return (
        sum_per_column(value_metrics, col_names)
        .withColumn("distance", distance)
        .drop("n_compared")
    )


def dependency_drift(
    old_df: DataFrame, new_df: DataFrame, candidates: Candidates
) -> DataFrame:
    """Report whether candidates start or stop holding as ``cand_id, score_old, score_new, drift``.

    The score is the lowest majority share of any group, or 1 for an empty table. ``drift`` is
    'holds', 'lost', 'gained' or 'fails'.
    """
    candidates_by_id = index_candidates(candidates)
    scores = create_local_table(
        old_df.sparkSession,
        [(cand_id,) for cand_id in candidates_by_id],
        "cand_id long",
    )
    for score_col, df in (("score_old", old_df), ("score_new", new_df)):
        version_scores = soft_scores(df, candidates_by_id).select(
            "cand_id", F.col("p_min").alias(score_col)
        )
        scores = scores.join(F.broadcast(version_scores), "cand_id", "left").fillna(
            {score_col: 1.0}
        )
    holds_in_old = F.col("score_old") == 1
    holds_in_new = F.col("score_new") == 1
    drift = (
        F.when(holds_in_old & holds_in_new, "holds")
        .when(holds_in_old, "lost")
        .when(holds_in_new, "gained")
    )
    return scores.withColumn("drift", drift.otherwise("fails"))
