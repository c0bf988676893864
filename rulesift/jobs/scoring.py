"""Jobs that score the analysts' candidate dependencies against the voters table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulesift.dependency import DELTA, Dependency
from rulesift.jobs.register import (
    CLEANED_FIELDS,
    SNAPSHOT_LAYOUT,
    read_candidates,
    read_fields,
    read_rules,
    read_voters,
    table_path,
)
from rulesift.operators import (
    contingency,
    distances,
    drift,
    estimates,
    pairwise,
    scoring,
)
from rulesift.operators.columns import trim_fields
from rulesift.operators.sampling import FRACTIONS
from rulesift.plans.cascade import sample_cascade
from rulesift.plans.cleaning import read_rows
from rulesift.sources.tables import repartition_small_input


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[int, Dependency]]:
    return repartition_small_input(read_voters(spark, data_dir)), read_candidates(
        spark, data_dir
    )


def expand_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voter row's LHS group and RHS value for each declared soft rule."""
    rules = read_rules(spark, data_dir, "soft")
    observations_df = contingency.expand_candidates(
        read_voters(spark, data_dir), rules, ["row_id"]
    )
    return observations_df.withColumnRenamed("cand_id", "rule_id")


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by candidate, LHS group and RHS value."""
    return contingency.pair_counts(*_read_inputs(spark, data_dir))


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by candidate and LHS group."""
    return contingency.group_sizes(*_read_inputs(spark, data_dir))


def peak_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's maximum row count over all (LHS group, RHS value) pairs."""
    return contingency.peak_counts(*_read_inputs(spark, data_dir))


def group_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LHS group's size and the share of its most frequent RHS value."""
    return contingency.group_ratios(*_read_inputs(spark, data_dir))


def distinct_rhs_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct RHS values per candidate and LHS group."""
    return contingency.distinct_rhs_values(*_read_inputs(spark, data_dir))


def soft_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's peak and worst-group soft dependency scores."""
    return scoring.soft_scores(*_read_inputs(spark, data_dir)).drop("n_rows", "n_off")


def delta_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate as exact (0), within edit distance 1 (1) or violated (2)."""
    return distances.delta_scores(*_read_inputs(spark, data_dir))


def delta_scores_two_edits(
    spark: SparkSession, data_dir: str, delta: int = 2
) -> DataFrame:
    """Return each candidate's maximum edit distance within a group, capped at ``delta + 1``."""
    return distances.delta_scores(*_read_inputs(spark, data_dir), delta)


def scores_on_samples(
    spark: SparkSession, data_dir: str, fractions: Sequence[float] = (*FRACTIONS, 1.0)
) -> DataFrame:
    """Score each candidate on samples of increasing size and on the full table for comparison."""
    return scoring.scores_on_samples(
        *_read_inputs(spark, data_dir), fractions, key="row_id"
    )


def majority_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's edit distance from its group's most frequent value, per delta rule."""
    rules = read_rules(spark, data_dir, "delta")
    distances_df = distances.majority_distances(
        repartition_small_input(read_voters(spark, data_dir)), rules
    )
    return distances_df.withColumnRenamed("cand_id", "rule_id")


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise edit distances between the RHS values in each group, per delta rule."""
    rules = read_rules(spark, data_dir, "delta")
    pairs_df = distances.pair_distances(
        repartition_small_input(read_voters(spark, data_dir)), rules
    )
    return pairs_df.withColumnRenamed("cand_id", "rule_id")


def sample_cascade_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune exact dependency candidates on samples of increasing size, then on the full table."""
    candidates = read_candidates(spark, data_dir)
    return sample_cascade(read_voters(spark, data_dir), candidates, key="row_id")


def sample_cascade_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune delta dependency candidates on samples of increasing size, then on the full table."""
    candidates = read_candidates(spark, data_dir)
    return sample_cascade(
        read_voters(spark, data_dir), candidates, delta=DELTA, key="row_id"
    )


def counterexamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pair of conflicting rows for each violated candidate."""
    return scoring.counterexamples(*_read_inputs(spark, data_dir))


def worst_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's top ten LHS groups by violating row count."""
    return scoring.worst_groups(*_read_inputs(spark, data_dir))


def error_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate's error by violating row pairs, affected rows and rows to remove."""
    return scoring.error_measures(*_read_inputs(spark, data_dir))


def information_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate by the conditional entropy of its RHS given its LHS."""
    return scoring.information_scores(*_read_inputs(spark, data_dir))


def numeric_delta_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric spread within groups, for fields like age where edit distance misleads."""
    return scoring.numeric_delta_scores(*_read_inputs(spark, data_dir))


def scores_after_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each candidate's violations are due only to case and whitespace."""
    return scoring.scores_after_text_cleanup(*_read_inputs(spark, data_dir))


def dependency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candidates that start or stop holding between the loaded and incoming snapshots."""
    loaded_df = trim_fields(
        repartition_small_input(read_fields(spark, data_dir)), skip_first=True
    )
    incoming_df = read_rows(
        spark, table_path(data_dir, "snapshot_lines"), SNAPSHOT_LAYOUT
    )
    return drift.dependency_drift(
        loaded_df, incoming_df, read_candidates(spark, data_dir)
    )


def dependency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dependency strength for every ordered pair of cleaned fields."""
    return pairwise.dependency_matrix(read_voters(spark, data_dir), CLEANED_FIELDS)


def approx_dependency_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all pairs of cleaned fields for likely dependencies using approximate counts."""
    return estimates.approx_dependency_screen(
        read_voters(spark, data_dir), CLEANED_FIELDS
    )


def approx_row_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of rows that violate each candidate."""
    return estimates.approx_row_error(*_read_inputs(spark, data_dir))


def approx_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's group size percentiles to show if its soft score is meaningful."""
    return estimates.approx_group_sizes(*_read_inputs(spark, data_dir))
