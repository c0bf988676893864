"""Edit distances between the RHS values within each group.

Comparing all pairs of values in a group is quadratic. Most groups can instead be resolved in one
aggregation from their *extremes*: the lexicographic min and max, the min and max by reversed
string, and a shortest and a longest value. Any prefix, suffix or length shared by the extremes is
shared by the whole group.

This is exact up to distance 1. Strings that are pairwise one edit apart either all have the form
``prefix + at most one character + suffix``, which holds for the group if it holds for the
extremes, or form a triangle such as 'ab', 'a', 'b', to which no fourth string can be added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import DELTA, Candidates, index_candidates
from rulesift.functions.edits import bounded_edit_distance, max_edit_distance
from rulesift.operators.contingency import (
    PART_COL,
    count_bulk_tasks,
    group_by_key,
    distinct_rhs_values,
    get_group_key,
    compute_group_majorities,
    pair_counts,
    group_partial_summaries,
)
from rulesift.operators.sampling import sample_rows
from rulesift.operators.skew import lookup_join, get_shuffle_partitions
from rulesift.sources.scratch import materialize

VALUES_PER_BLOCK = 256


def compute_group_diameters(
    values: DataFrame, delta: int, *extra_aggs: Column, worst_only: bool = False
) -> DataFrame:
    """Compute each group's maximum pairwise edit distance ``max_dist``, capped at ``delta + 1``.

    ``values`` must have one row per group and RHS value. ``extra_aggs`` are additional aggregates.
    With ``worst_only``, once one group refutes a candidate, its other groups only get lower bounds.
    """
    if delta <= 1:
        return _estimate_diameters_from_extremes(values, delta, *extra_aggs).drop(
            "_extremes", "_n_values"
        )
    group_key = get_group_key(values)
    values = materialize(values)
    groups = materialize(_estimate_diameters_from_extremes(values, delta, *extra_aggs))
    may_be_inexact = F.col("max_dist").between(2, delta) & (
        F.col("_n_values") > F.size("_extremes")
    )
    unresolved = groups.where(
        may_be_inexact & (_distance_upper_bound() > F.col("max_dist"))
    )
    if worst_only:
        refuted = groups.where(F.col("max_dist") > delta).select("cand_id").distinct()
        unresolved = unresolved.join(F.broadcast(refuted), "cand_id", "left_anti")
    unresolved = materialize(unresolved.select(*group_key, "_extremes"))
    if unresolved.isEmpty():
        return groups.drop("_extremes", "_n_values")
    return (
        groups.join(
            _compute_exact_diameters(values, unresolved, delta), group_key, "left"
        )
        .withColumn("max_dist", F.coalesce("_measured", "max_dist"))
        .drop("_extremes", "_n_values", "_measured")
    )


def sized_diameters(df: DataFrame, candidates: Candidates, delta: int) -> DataFrame:
    """Return :func:`compute_group_diameters` for ``df``, plus each group's row count ``n_group``.

    A group's extremes can be derived from its partial aggregates. When the extremes are sufficient,
    a large table is therefore pre-aggregated by part, then merged by group with a task count scaled
    to its size.
    """
    candidates_by_id = index_candidates(candidates)
    group_size = F.sum("n_rows").alias("n_group")
    counts = pair_counts(df, candidates_by_id, in_parts=delta <= 1)
    if PART_COL not in counts.columns:
        return compute_group_diameters(counts, delta, group_size)
    partials = group_by_key(counts).agg(
        F.count("*").alias("_n_values"), _extremes(), group_size
    )
    count_cols = ["_n_values", "n_group"]
    values = partials.select(
        *get_group_key(partials),
        *count_cols,
        F.posexplode("_extremes").alias("_place", "rhs_value"),
    )
    count_aggs = (
        F.sum(F.when(F.col("_place") == 0, F.col(name))).alias(name)
        for name in count_cols
    )
    groups = group_partial_summaries(
        values, count_bulk_tasks(df, len(candidates_by_id))
    ).agg(_extremes(), *count_aggs)
    return _add_distance_lower_bound(groups, delta).drop("_extremes", "_n_values")


def _distance_upper_bound() -> Column:
    """Bound a group's diameter by its maximum value length minus the common prefix and suffix."""
    min_length = "array_min(transform(_extremes, each -> length(each)))"

    def build_affix_length_sql(side: str) -> str:
        all_match = (
            f"forall(_extremes, each -> {side}(each, n) = {side}(_extremes[0], n))"
        )
        return f"array_max(filter(sequence(0, {min_length}), n -> {all_match}))"

    affix_length = f"least({build_affix_length_sql('left')} + {build_affix_length_sql('right')}, {min_length})"
    return F.expr(f"length(_extremes[0]) - {affix_length}")


def _extremes() -> Column:
    """Build the aggregate that collects a group's extreme RHS values as ``_extremes``."""
    value = F.col("rhs_value")
    extremes = F.array(
        F.max_by(value, F.length(value)),
        F.min_by(value, F.length(value)),
        F.min(value),
        F.max(value),
        F.reverse(F.min(F.reverse(value))),
        F.reverse(F.max(F.reverse(value))),
    )
    return F.array_distinct(extremes).alias("_extremes")


def _estimate_diameters_from_extremes(
    values: DataFrame, delta: int, *extra_aggs: Column
) -> DataFrame:
    """Compute a lower bound ``max_dist`` per group, exact when it is 0, 1 or above ``delta``."""
    groups = group_by_key(values).agg(
        F.count("*").alias("_n_values"), _extremes(), *extra_aggs
    )
    return _add_distance_lower_bound(groups, delta)


def _add_distance_lower_bound(groups: DataFrame, delta: int) -> DataFrame:
    extremes = F.col("_extremes")
    shorter_values = F.filter(
        extremes, lambda value: F.length(value) < F.length(extremes[0])
    )
    exceeds_one_edit = (F.col("_n_values") > 3) & (F.size(shorter_values) > 1)
    min_diameter = F.when(exceeds_one_edit, min(2, delta + 1)).otherwise(1)
    lower_bound = F.greatest(max_edit_distance(extremes, extremes, delta), min_diameter)
    return groups.withColumn(
        "max_dist", F.when(F.col("_n_values") == 1, 0).otherwise(lower_bound)
    )


def _compute_exact_diameters(
    values: DataFrame, unresolved: DataFrame, delta: int
) -> DataFrame:
    """Compute the exact capped diameter ``_measured`` for groups not resolved by their extremes.

    One linear pass against the extremes resolves most groups. In the rest, every value is within
    ``delta`` edits of all extremes even though those vary in more than ``delta`` positions, so the
    group size is bounded by the alphabet and the value length, regardless of the table size.
    """
    group_key = get_group_key(values)
    dist_to_extremes = max_edit_distance(
        F.array("rhs_value"), F.col("_extremes"), delta
    )
    lower_bounds = materialize(
        lookup_join(values, unresolved, group_key, stored=True)
        .groupBy(*group_key)
        .agg(F.max(dist_to_extremes).alias("_measured"))
    )
    remaining_groups = lower_bounds.where(F.col("_measured") <= delta).select(
        *group_key
    )
    tiles = _tiles(
        lookup_join(values, remaining_groups, group_key, "left_semi", stored=True)
    )
    tile_max_dist = max_edit_distance(F.col("lefts"), F.col("rights"), delta)
    return (
        lower_bounds.union(tiles.select(*group_key, tile_max_dist))
        .groupBy(*group_key)
        .agg(F.max("_measured").alias("_measured"))
    )


def _tiles(values: DataFrame) -> DataFrame:
    """Split each group's values into blocks and return one row (tile) per pair of blocks.

    ``lefts`` and ``rights`` hold the two blocks; ``diagonal`` marks a block paired with itself.
    """
    group_key = get_group_key(values)
    n_blocks = F.ceil(F.count("*") / VALUES_PER_BLOCK).cast("int")
    large_groups = (
        values.groupBy(*group_key)
        .agg(n_blocks.alias("n_blocks"))
        .where(F.col("n_blocks") > 1)
    )
    blocks = (
        lookup_join(values, large_groups, group_key, "left")
        .fillna({"n_blocks": 1})
        .groupBy(
            *group_key,
            "n_blocks",
            F.pmod(F.hash("rhs_value"), F.col("n_blocks")).alias("block"),
        )
        .agg(F.collect_list("rhs_value").alias("members"))
    )
    # Tiles are cheap to shuffle but expensive to process, so their partitions must not be coalesced.
    return (
        blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .repartition(
            get_shuffle_partitions(values.sparkSession), *group_key, "low", "high"
        )
        .groupBy(*group_key, "low", "high")
        .agg(
            F.min_by("members", "block").alias("lefts"),
            F.max_by("members", "block").alias("rights"),
            F.count("*").alias("n_filled_blocks"),
        )
        .withColumn("diagonal", F.col("low") == F.col("high"))
        .where("diagonal OR n_filled_blocks = 2")
        .select(*group_key, "lefts", "rights", "diagonal")
    )


def delta_scores(
    df: DataFrame,
    candidates: Candidates,
    delta: int = DELTA,
    sample: float | None = None,
) -> DataFrame:
    """Return ``cand_id, max_dist``: the maximum distance in any group, capped at ``delta + 1``.

    The score is 0 if and only if the dependency holds. ``sample`` is the fraction of rows to score.
    """
    input_df = df if sample is None else sample_rows(df, sample)
    diameters = compute_group_diameters(
        distinct_rhs_values(input_df, candidates), delta, worst_only=True
    )
    return diameters.groupBy("cand_id").agg(F.max("max_dist").alias("max_dist"))


def majority_distances(
    df: DataFrame, candidates: Candidates, delta: int = DELTA
) -> DataFrame:
    """Return each group's RHS values with ``n_rows``, ``majority_value`` and the ``dist`` to it.

    Distances are capped at ``delta + 1``. Like :func:`pair_distances`, this reveals typos and
    outliers in a group, but needs only one row per value regardless of the group size.
    """
    counts = materialize(pair_counts(df, candidates))
    group_key = get_group_key(counts)
    multi_value_groups = (
        compute_group_majorities(counts)
        .where("n_values > 1")
        .select(*group_key, "majority_value")
    )
    majority = F.coalesce("majority_value", "rhs_value")
    return lookup_join(counts, multi_value_groups, group_key, "left").withColumns(
        {
            "majority_value": majority,
            "dist": bounded_edit_distance(F.col("rhs_value"), majority, delta),
        }
    )


def rhs_value_pairs(df: DataFrame, candidates: Candidates) -> DataFrame:
    """List pairs ``value_a <= value_b`` of each group's distinct RHS values, including self-pairs.

    The output is inherently quadratic in a group's distinct values. It is meant for inspection;
    no score or search depends on it. The tiles of a large group are distributed across tasks.
    """
    values = materialize(distinct_rhs_values(df, candidates))
    return (
        _tiles(values)
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .where(~F.col("diagonal") | (F.col("left") <= F.col("right")))
        .select(
            *get_group_key(values),
            F.least("left", "right").alias("value_a"),
            F.greatest("left", "right").alias("value_b"),
        )
    )


def pair_distances(
    df: DataFrame, candidates: Candidates, delta: int = DELTA
) -> DataFrame:
    """Return :func:`rhs_value_pairs` with the edit distance ``dist``, capped at ``delta + 1``."""
    distance = bounded_edit_distance(F.col("value_a"), F.col("value_b"), delta)
    return rhs_value_pairs(df, candidates).withColumn("dist", distance)
