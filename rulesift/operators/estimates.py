"""Approximate statistics for exploring very large tables, using full scans but small shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Candidates, get_candidate_columns, index_candidates
from rulesift.functions.text import text_sql
from rulesift.operators.cells import aggregate_per_column
from rulesift.operators.columns import resolve_columns
from rulesift.operators.contingency import build_candidate_positions, group_sizes
from rulesift.operators.sampling import SEED, sample_rows
from rulesift.operators.skew import get_broadcast_limit, salted_join
from rulesift.sources.tables import create_local_table, repartition_small_input

# The error of a frequent-items sketch tracking m items is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Minimum sampled rows for a group's size estimate to be reliable enough for downsampling.
_MIN_RELIABLE_SAMPLE_SIZE = 30

# Memory per sampled group. The sample selects at most one group per row and candidate.
_BYTES_PER_SAMPLED_ROW = 48


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, precision: int = 14
) -> DataFrame:
    """Return HyperLogLog counts ``col_name, n_estimate``; standard error 2 ** (-precision / 2)."""
    # Hash the values first, because the sketch ignores empty strings.
    estimate_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({{cell}}), {precision}))"
    )
    return aggregate_per_column(
        df, resolve_columns(df, columns), n_estimate=estimate_sql
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str] | None = None, min_share: float = 0.01
) -> DataFrame:
    """Return ``col_name, field_value, n_estimate`` for the most frequent values of each column.

    Every value with a relative frequency of at least ``min_share`` is returned, and none below half
    of that. The count error is at most a fifth of ``min_share`` times the number of rows.
    """
    col_names = resolve_columns(df, columns)
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(5 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k_sql = f"approx_top_k({{cell}}, {k}, {max_items_tracked})"
    return (
        aggregate_per_column(df, col_names, n_rows="count(*)", top=top_k_sql)
        .select("col_name", "n_rows", F.inline("top"))
        .where(F.col("count") >= 0.75 * min_share * F.col("n_rows"))
        .selectExpr("col_name", "item AS field_value", "count AS n_estimate")
    )


def _hash_cells(columns: Sequence[str]) -> Column:
    hashes = ", ".join(f"xxhash64({text_sql(name)})" for name in columns)
    return F.expr(f"cast(array({hashes}) AS array<long>)").alias("hashes")


def approx_dependency_screen(
    df: DataFrame, columns: Sequence[str] | None = None, precision: int = 12
) -> DataFrame:
    """Return ``lhs, rhs, strength``: the estimated ratio of distinct LHS values to distinct pairs.

    The estimate is capped at 1. The true ratio is 1 if and only if ``lhs`` determines ``rhs``. Each
    column is read and hashed once, then sketched with each of the next n // 2 of the n columns,
    wrapping around at the end.
    """
    col_names = resolve_columns(df, columns)
    offsets = range(len(col_names) // 2 + 1)
    cells = repartition_small_input(df).select(_hash_cells(col_names))
    cells = cells.select("hashes", F.posexplode_outer("hashes").alias("place", "own"))
    other_hashes = (
        f"get(hashes, (place + {offset}) % {len(col_names)})" for offset in offsets
    )
    pair_hashes = cells.selectExpr(
        "place",
        *(
            f"xxhash64(own, {other}) AS pair{offset}"
            for offset, other in enumerate(other_hashes)
        ),
    )
    estimates = pair_hashes.groupBy("place").agg(
        *(
            F.expr(f"hll_sketch_estimate(hll_sketch_agg(pair{offset}, {precision}))")
            for offset in offsets
        )
    )
    n_distinct = {
        frozenset(
            [col_names[col_idx], col_names[(col_idx + offset) % len(col_names)]]
        ): estimate
        for col_idx, *estimates_by_offset in sorted(estimates.collect())
        for offset, estimate in enumerate(estimates_by_offset)
    }
    rows = [
        (
            lhs,
            rhs,
            min(1.0, n_distinct[frozenset([lhs])] / n_distinct[frozenset([lhs, rhs])]),
        )
        for lhs, rhs in permutations(col_names if n_distinct else [], 2)
    ]
    return create_local_table(
        df.sparkSession, rows, "lhs string, rhs string, strength double"
    )


def approx_group_sizes(
    df: DataFrame, candidates: Candidates, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return group size percentiles ``cand_id, pct, group_size``, with at most 0.1% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        group_sizes(df, candidates)
        .groupBy("cand_id")
        .agg(F.percentile_approx("n_group", quantiles, 2000).alias("sizes"))
        .select("cand_id", F.posexplode("sizes").alias("slot", "group_size"))
        .select(
            "cand_id",
            F.get(F.lit(list(percentiles)), "slot").alias("pct"),
            "group_size",
        )
    )


def _hash_observations(
    df: DataFrame, candidates: Candidates, *passthrough_cols: str
) -> DataFrame:
    """Hash the group key and RHS value per row and candidate as ``cand_id, digest, value``."""
    col_names = resolve_columns(df, get_candidate_columns(candidates))
    max_lhs_size = max(
        (len(candidate.lhs) for candidate in index_candidates(candidates).values()),
        default=0,
    )
    lhs_hashes = (f"get(hashes, get(pick.lhs, {i}))" for i in range(max_lhs_size))
    return (
        df.select(_hash_cells(col_names), *passthrough_cols)
        .withColumn("pick", F.explode(build_candidate_positions(candidates, col_names)))
        .selectExpr(
            "pick.id AS cand_id",
            f"xxhash64({', '.join(['pick.id', *lhs_hashes])}) AS digest",
            "get(hashes, pick.rhs) AS value",
            *passthrough_cols,
        )
    )


def approx_row_error(
    df: DataFrame, candidates: Candidates, sample_size: int = 12_000, seed: int = SEED
) -> DataFrame:
    """Return ``cand_id, error_estimate``: the fraction of rows not matching their group's majority.

    Scoring a row sample directly would miss conflicts in small groups, whose other rows aren't
    sampled. The sample is therefore only used to select groups. These are read from the full table
    as hashes, with very large ones downsampled, and each sampled row is assigned its group's error
    rate. The standard error is at most about ``0.5 / sqrt(sample_size)``, and a dependency that
    holds scores exactly 0.
    """
    candidates_by_id = index_candidates(candidates)
    fraction = sample_size / max(df.count(), sample_size)
    sampled = _hash_observations(sample_rows(df, fraction, seed), candidates_by_id)
    sampled_groups = sampled.groupBy("digest").agg(F.count("*").alias("hits"))

    n_sampled = F.col("hits")
    keep_row = (n_sampled < _MIN_RELIABLE_SAMPLE_SIZE) | (
        F.col("_luck") * n_sampled / fraction < 5 * sample_size
    )
    observations = _hash_observations(
        df.withColumn("_luck", F.rand(seed + 1)), candidates_by_id, "_luck"
    )
    if _BYTES_PER_SAMPLED_ROW * sample_size * len(
        candidates_by_id
    ) <= get_broadcast_limit(df.sparkSession):
        group_rows = observations.join(F.broadcast(sampled_groups), "digest")
    else:
        group_rows = salted_join(observations, sampled_groups, ["digest"])
    group_key = ["cand_id", "digest", "hits"]
    return (
        group_rows.where(keep_row)
        .groupBy(*group_key, "value")
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*group_key)
        .agg((1 - F.max("n_rows") / F.sum("n_rows")).alias("error"))
        .groupBy("cand_id")
        .agg(
            (F.sum(n_sampled * F.col("error")) / F.sum(n_sampled)).alias(
                "error_estimate"
            )
        )
    )
