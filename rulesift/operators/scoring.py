"""Measure how closely candidate dependencies hold and find the rows that violate them.

Candidates with no input rows to evaluate are omitted from the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulesift.dependency import (
    DELTA,
    Candidates,
    Dependency,
    get_candidate_columns,
    index_candidates,
)
from rulesift.functions.aggregates import total_entropy_bits
from rulesift.operators.blocks import EncodedTable
from rulesift.operators.columns import require_columns, normalize_text_columns
from rulesift.operators.contingency import (
    count_bulk_observations,
    count_pairs,
    distinct_rhs_values,
    expand_candidates,
    get_group_key,
    compute_group_majorities,
    group_summaries,
    get_lhs_value_columns,
    pair_counts,
    summarize_groups,
)
from rulesift.operators.distances import delta_scores, compute_group_diameters
from rulesift.operators.sampling import FRACTIONS, SEED, nested_samples, sample_rows
from rulesift.operators.shapes import group_shapes
from rulesift.sources.tables import create_local_table


def score_groups(
    groups: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate group summaries to one row per candidate and ``by``; see :func:`soft_scores`."""
    group_size = F.col("n_group")
    majority_count = F.col("n_majority")
    return groups.groupBy("cand_id", *by).agg(
        F.count("*").alias("n_groups"),
        F.max(majority_count).alias("n_peak"),
        (F.max(majority_count) / F.max(group_size)).alias("p_peak"),
        F.min(majority_count / group_size).alias("p_min"),
        F.sum(group_size).alias("n_rows"),
        F.sum(group_size - majority_count).alias("n_off"),
        *extra_aggs,
    )


def soft_scores(
    df: DataFrame,
    candidates: Candidates,
    sample: float | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return ``cand_id, n_groups, n_peak, p_peak, p_min, n_rows, n_off`` for each candidate.

    ``p_min`` is the lowest majority ratio of any group, and is 1 exactly when the dependency holds.
    ``p_peak`` is the largest majority count, ``n_peak``, divided by the largest group size; it only
    reflects large groups and can be 1 for a violated dependency. ``n_off`` counts the rows that
    differ from their group's majority value. If set, ``sample`` is the fraction of rows to score.
    """
    input_df = df if sample is None else sample_rows(df, sample)
    return score_groups(group_summaries(input_df, candidates, weight))


def scores_on_samples(
    df: DataFrame,
    candidates: Candidates,
    fractions: Sequence[float] = (*FRACTIONS, 1.0),
    delta: int = DELTA,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Return ``cand_id, stage, n_rows, p_peak, p_min, max_dist`` for each non-empty nested sample.

    All samples share one scan: rows are counted at the first stage that includes them, and those
    counts are then added to every later stage.
    """
    sampled = nested_samples(df, fractions, seed, key, stage="_stage")
    # Treat the stage as an extra LHS value so that each sample is grouped separately.
    observations = expand_candidates(sampled, candidates, ["_stage"]).withColumnRenamed(
        "_stage", "x0"
    )
    stages = F.explode(F.sequence("x0", F.lit(len(fractions))))
    counts = count_pairs(
        count_pairs(observations).withColumn("x0", stages), weight="n_rows"
    )
    size_aggs = F.sum("n_rows").alias("n_group"), F.max("n_rows").alias("n_majority")
    groups = compute_group_diameters(counts, delta, *size_aggs).withColumnRenamed(
        "x0", "stage"
    )
    scores = score_groups(groups, F.max("max_dist").alias("max_dist"), by=["stage"])
    return scores.select("cand_id", "stage", "n_rows", "p_peak", "p_min", "max_dist")


def broken_candidates(
    df: DataFrame, candidates: Candidates, delta: int = 0
) -> set[int]:
    """Return the ids of candidates with a group whose RHS values differ by over ``delta`` edits."""
    candidates_by_id = index_candidates(candidates)
    if not candidates_by_id:
        return set()
    if delta:
        violations = delta_scores(df, candidates_by_id, delta).where(
            F.col("max_dist") > delta
        )
    elif count_bulk_observations(df, len(candidates_by_id)):
        require_columns(df.columns, get_candidate_columns(candidates_by_id))
        shapes = group_shapes(
            EncodedTable.of(df, get_candidate_columns(candidates_by_id)),
            candidates_by_id,
        )
        violations = shapes.where("n_majority < n_group")
    else:
        values = distinct_rhs_values(df, candidates_by_id)
        violations = (
            values.groupBy(*get_group_key(values)).count().where(F.col("count") > 1)
        )
    return {row.cand_id for row in violations.select("cand_id").distinct().collect()}


def error_measures(df: DataFrame, candidates: Candidates) -> DataFrame:
    """Compute the error measures of Kivinen and Mannila (1995) as ``cand_id, g1, g2, g3``.

    These are, respectively, the fractions of violating row pairs, of rows in a violating group,
    and of rows that must be removed for the dependency to hold.
    """
    agreeing_pairs = F.sum(F.pow("n_rows", 2)).alias("agreeing_pairs")
    groups = summarize_groups(pair_counts(df, candidates), agreeing_pairs)
    group_size = F.col("n_group")
    has_violation = F.col("n_values") > 1
    violating_pairs = F.when(
        has_violation, F.pow(group_size, 2) - F.col("agreeing_pairs")
    ).otherwise(0.0)
    return groups.groupBy("cand_id").agg(
        (F.sum(violating_pairs) / F.pow(F.sum(group_size), 2)).alias("g1"),
        (
            F.sum(F.when(has_violation, group_size).otherwise(0)) / F.sum(group_size)
        ).alias("g2"),
        (F.sum(group_size - F.col("n_majority")) / F.sum(group_size)).alias("g3"),
    )


def information_scores(df: DataFrame, candidates: Candidates) -> DataFrame:
    """Compute entropy scores as ``cand_id, rhs_entropy, cond_entropy, unexplained``.

    ``unexplained`` is ``cond_entropy / rhs_entropy``. A column's entropy equals its conditional
    entropy given an empty LHS, so one scan computes both.
    """
    dependency_ids: dict[Dependency, int] = {}
    mapping_rows = [
        (dependency_ids.setdefault(dependency, len(dependency_ids)), cand_id, given_lhs)
        for cand_id, candidate in index_candidates(candidates).items()
        for dependency, given_lhs in (
            (candidate, True),
            (Dependency((), candidate.rhs), False),
        )
    ]
    counts = pair_counts(df, list(dependency_ids))
    entropies = (
        summarize_groups(counts, total_entropy_bits(F.col("n_rows")).alias("bits"))
        .groupBy(F.col("cand_id").alias("measured"))
        .agg((F.sum("bits") / F.sum("n_group")).alias("entropy"))
    )
    mapping_df = create_local_table(
        df.sparkSession, mapping_rows, "measured long, cand_id long, given_lhs boolean"
    )
    return (
        entropies.join(F.broadcast(mapping_df), "measured")
        .groupBy("cand_id")
        .agg(
            F.max(F.when(~F.col("given_lhs"), F.col("entropy"))).alias("rhs_entropy"),
            F.max(F.when(F.col("given_lhs"), F.col("entropy"))).alias("cond_entropy"),
        )
        .withColumn("unexplained", F.try_divide("cond_entropy", "rhs_entropy"))
    )


def numeric_delta_scores(
    df: DataFrame, candidates: Candidates, tolerance: int = 1
) -> DataFrame:
    """Return ``cand_id, n_rows, max_spread, n_wide_groups`` for RHS values of one to nine digits.

    A group's spread is its maximum minus its minimum. ``n_wide_groups`` counts the groups whose
    spread exceeds ``tolerance``.
    """
    value = F.col("rhs_value")
    starts_with_digit = (value >= "0") & (value < ":")
    observations = expand_candidates(df, candidates)
    numeric_df = observations.where(starts_with_digit & value.rlike(r"\A[0-9]{1,9}\z"))
    numeric_value = value.try_cast("long")
    groups = numeric_df.groupBy(*get_group_key(numeric_df)).agg(
        F.count("*").alias("n_group"),
        (F.max(numeric_value) - F.min(numeric_value)).alias("spread"),
    )
    return groups.groupBy("cand_id").agg(
        F.sum("n_group").alias("n_rows"),
        F.max("spread").alias("max_spread"),
        F.count_if(F.col("spread") > tolerance).alias("n_wide_groups"),
    )


def scores_after_text_cleanup(df: DataFrame, candidates: Candidates) -> DataFrame:
    """Count violating rows before and after normalizing case and whitespace.

    Returns ``cand_id, n_off_raw, n_off_clean``. The pair counts are normalized and re-aggregated,
    so a repeated pair is normalized only once.
    """
    raw_counts = pair_counts(df, candidates)
    normalized_counts = count_pairs(
        normalize_text_columns(
            raw_counts, [*get_lhs_value_columns(raw_counts), "rhs_value"]
        ),
        weight="n_rows",
    )
    raw_scores, normalized_scores = (
        score_groups(summarize_groups(counts))
        for counts in (raw_counts, normalized_counts)
    )
    return raw_scores.selectExpr("cand_id", "n_off AS n_off_raw").join(
        normalized_scores.selectExpr("cand_id", "n_off AS n_off_clean"), "cand_id"
    )


def counterexamples(
    df: DataFrame, candidates: Candidates, row_id: str = "row_id"
) -> DataFrame:
    """Find one violating pair of rows for each candidate that does not hold.

    Returns ``cand_id, row_id_a, row_id_b, value_a, value_b``.
    """
    observations = expand_candidates(df, candidates, carry=[row_id])
    group_key = get_group_key(observations)
    example_row = F.struct("first_row", "rhs_value")
    return (
        observations.groupBy(*group_key, "rhs_value")
        .agg(F.min(row_id).alias("first_row"))
        .groupBy(*group_key)
        .agg(F.min(example_row).alias("a"), F.max(example_row).alias("b"))
        .where(F.col("a") != F.col("b"))
        .groupBy("cand_id")
        .agg(F.min(F.struct("a", "b")).alias("pair"))
        .select(
            "cand_id",
            F.col("pair.a.first_row").alias("row_id_a"),
            F.col("pair.b.first_row").alias("row_id_b"),
            F.col("pair.a.rhs_value").alias("value_a"),
            F.col("pair.b.rhs_value").alias("value_b"),
        )
    )


def worst_groups(df: DataFrame, candidates: Candidates, top_n: int = 10) -> DataFrame:
    """Return each candidate's ``top_n`` groups by ``n_off``, the number of non-majority rows.

    Spark applies the rank limit in each task before the shuffle, so the window processes few rows.
    """
    groups = compute_group_majorities(pair_counts(df, candidates))
    lhs_columns = get_lhs_value_columns(groups)
    rank_window = Window.partitionBy("cand_id").orderBy(F.desc("n_off"), *lhs_columns)
    return (
        groups.withColumn("n_off", F.col("n_group") - F.col("n_majority"))
        .where(F.col("n_off") > 0)
        .withColumn("group_rank", F.row_number().over(rank_window))
        .where(F.col("group_rank") <= top_n)
        .select(
            "cand_id", "group_rank", *lhs_columns, "n_group", "majority_value", "n_off"
        )
    )
