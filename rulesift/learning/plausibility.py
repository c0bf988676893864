"""Classification of discovered dependencies as genuine or spurious."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rulesift.dependency import (
    MAX_LHS,
    Candidates,
    Dependency,
    compute_closure,
    index_candidates,
)
from rulesift.learning.classifier import fit_and_score
from rulesift.operators.columns import resolve_columns
from rulesift.plans.discovery import build_dependency_table
from rulesift.plans.search import SearchContext

_PENALTY = 0.1


def _compute_group_stats(
    search: SearchContext, column_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], Row]:
    """Return the group count and largest group size for each column set."""
    scores_df = search.all_scores(
        [Dependency(columns, columns[0]) for columns in column_sets]
    )
    stats_df = scores_df.selectExpr("cand_id", "n_groups", "n_peak AS n_largest")
    return {column_sets[row.cand_id]: row for row in stats_df.collect()}


def _extract_features(
    dependency: Dependency,
    n_groups: int,
    group_stats: Mapping[tuple[str, ...], Row],
    n_rows: int,
    column_order: Sequence[str],
) -> list[float]:
    """Build a dependency's features. Whether it holds is omitted, since declared rules may not."""
    n_tests = n_rows - n_groups
    rhs_stats = group_stats[(dependency.rhs,)]
    majority_share = rhs_stats.n_largest / n_rows
    rhs_tokens = set(dependency.rhs.split("_")[:-1])
    return [
        float(len(dependency.lhs)),
        n_tests / n_rows,
        # If one LHS column is nearly unique, the others only distinguish a few rows.
        (len(dependency.lhs) > 1)
        * max(group_stats[(name,)].n_groups for name in dependency.lhs)
        / n_rows,
        majority_share,
        # Approximate number of violating rows if the LHS and RHS were independent.
        math.log1p(n_tests * (1 - majority_share)),
        math.log(n_groups / rhs_stats.n_groups),
        math.log(
            min(
                abs(column_order.index(name) - column_order.index(dependency.rhs))
                for name in dependency.lhs
            )
        ),
        float(any(rhs_tokens & set(name.split("_")) for name in dependency.lhs)),
    ]


def classify_dependencies(
    df: DataFrame,
    rules: Candidates,
    columns: Sequence[str] | None = None,
    max_lhs: int = MAX_LHS,
) -> DataFrame:
    """Classify each minimal exact dependency as genuine or spurious.

    Returns ``lhs, rhs, declared, real_score, verdict, dep_rank``.

    The search covers ``columns`` (all by default) regardless of ``rules``, which only serve as
    positive examples. A dependency is ``declared`` if it is implied by the rules that hold exactly.
    The others are mostly spurious and serve as negative examples, as is usual in positive-unlabeled
    learning. Verdict and rank depend only on the score: at 0.5 or above, a dependency is more like
    the positive examples and is labeled 'rule'; otherwise it is labeled 'accident'.
    """
    search_columns = resolve_columns(df, columns)
    declared_rules = {
        rule.in_order(search_columns)
        for rule in index_candidates(rules).values()
        if not rule.is_trivial and set(rule.columns) <= set(search_columns)
    }
    with SearchContext(df, search_columns, max_lhs) as search:
        discovered = search.hard_by_representatives()
        column_sets = {rule.lhs for rule in declared_rules} | {
            (name,) for name in search_columns
        }
        group_stats = _compute_group_stats(search, sorted(column_sets))
    exact_rules = [
        rule
        for rule in declared_rules
        if discovered.keys() & {rule, *rule.generalizations()}
    ]
    group_counts = discovered | {
        rule: group_stats[rule.lhs].n_groups for rule in declared_rules if group_stats
    }

    attributes = {
        dependency: (
            dependency in discovered,
            dependency in declared_rules,
            dependency.rhs in compute_closure(dependency.lhs, exact_rules),
            _extract_features(
                dependency, n_groups, group_stats, search.total_weight, df.columns
            ),
        )
        for dependency, n_groups in sorted(group_counts.items())
    }
    schema = "found boolean, label boolean, declared boolean, features array<double>"
    features_df = build_dependency_table(df.sparkSession, attributes, schema).coalesce(
        1
    )
    features_df = features_df.withColumn("features", array_to_vector(F.col("features")))
    train_df = features_df.where("label OR NOT declared").withColumn("count", F.lit(1))
    scored_df = fit_and_score(
        train_df, features_df.where("found"), "real_score", _PENALTY, balance=True
    )
    # There is only one row per discovered dependency, so an unpartitioned window is safe.
    return scored_df.select(
        "lhs",
        "rhs",
        "declared",
        "real_score",
        F.expr("if(real_score >= 0.5, 'rule', 'accident')").alias("verdict"),
        F.row_number()
        .over(Window.orderBy(F.desc("real_score"), "lhs", "rhs"))
        .alias("dep_rank"),
    )
