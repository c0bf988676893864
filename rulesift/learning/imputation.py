"""Imputation of categorical values that no exact dependency can fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Dependency
from rulesift.operators.contingency import (
    expand_candidates,
    get_group_key,
    compute_group_majorities,
    pair_counts,
)
from rulesift.operators.skew import lookup_join

# Pseudocount added to every group size so that small groups get lower confidence.
_SMOOTHING = 0.5


def predict_by_context(
    train_df: DataFrame,
    input_df: DataFrame,
    target_column: str,
    contexts: Sequence[Sequence[str]],
    id_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Predict ``target_column`` for each input row and return ``<id_columns>, predicted``.

    Uses a decision list (Yarowsky, 1994). Each context is a set of columns to group ``train_df``
    by. A group predicts its majority value, with a confidence that grows with its purity and size.
    Each input row takes the prediction of its highest-confidence matching group. The global
    majority is the fallback, so the prediction is null only if there are no training rows.
    """
    predictors = [
        Dependency((), target_column),
        *(Dependency(context, target_column) for context in contexts),
    ]
    majorities_df = compute_group_majorities(
        pair_counts(train_df, predictors, filled_lhs=True)
    )
    join_keys = get_group_key(majorities_df)
    purity = F.col("n_majority") / (F.col("n_group") + _SMOOTHING)
    confidence = F.when(F.col("cand_id") == 0, 0.0).otherwise(purity)
    votes_df = majorities_df.select(
        *join_keys, F.struct(confidence, "cand_id", "majority_value").alias("vote")
    )

    expanded_df = expand_candidates(
        input_df.withColumn(target_column, F.lit("")), predictors, id_columns, True
    )
    return (
        lookup_join(expanded_df, votes_df, join_keys, "left")
        .groupBy(*id_columns)
        .agg(F.max("vote")["majority_value"].alias("predicted"))
    )
