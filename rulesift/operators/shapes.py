"""Group sizes, majority counts and entropies for many candidates, without the group values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Candidates, index_candidates
from rulesift.operators.blocks import Block, EncodedTable, Side, can_contain_groups

_PAIRS_SCHEMA = "cand_id long, key binary, value long, n long"
_GROUPS_SCHEMA = "cand_id long, key binary, n_group long, n_majority long, n_log_n double, n_groups long"


def group_shapes(
    table: EncodedTable, candidates: Candidates, weight: str | None = None
) -> DataFrame:
    """Summarize all groups by shape as ``cand_id, n_group, n_majority, n_groups, bits``.

    Each row represents ``n_groups`` groups of ``n_group`` rows, ``n_majority`` of which have the
    most frequent RHS value. ``bits`` is the entropy of the RHS values, summed over those rows.
    """
    candidates_by_id = index_candidates(candidates)
    passthrough_columns = [weight] if weight else []
    paths = sorted(
        ((*table.side(candidate.lhs), candidate.rhs), cand_id)
        for cand_id, candidate in candidates_by_id.items()
    )

    def count_run_pairs(run: Block) -> Iterator[dict]:
        for path, cand_id in paths:
            if can_contain_groups(run.codings, None, path):
                pairs = run.groups(path)
                yield {
                    "cand_id": cand_id,
                    "key": run.keys(path[:-1], pairs.leaders),
                    "value": run.cells[path[-1]][pairs.leaders].astype(np.int64),
                    "n": pairs.sizes(run.cells.get(weight)),
                }

    def summarize_block_groups(block: Block) -> Iterator[dict]:
        for path, cand_id in paths:
            if can_contain_groups(block.codings, block.pivot, path):
                yield {"cand_id": cand_id} | _summarize_block(block, path, weight)

    sides = {path: () for path, _ in paths}
    frequent_pairs = (
        table.map_runs(sides, count_run_pairs, _PAIRS_SCHEMA, passthrough_columns)
        .groupBy("cand_id", "key", "value")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "cand_id",
            "key",
            "n AS n_group",
            "n AS n_majority",
            "n * log2(n) AS n_log_n",
        )
    )
    # Merge the partial aggregates of frequent groups by key, and complete groups by shape.
    shape_columns = (
        F.when(F.isnull("key"), F.col(name)) for name in ("n_group", "n_majority")
    )
    return (
        table.map_blocks(
            sides, summarize_block_groups, _GROUPS_SCHEMA, passthrough_columns
        )
        .unionByName(frequent_pairs, allowMissingColumns=True)
        .groupBy("cand_id", "key", *shape_columns)
        .agg(
            F.expr("if(key IS NULL, max(n_group), sum(n_group))").alias("n_group"),
            F.max("n_majority").alias("n_majority"),
            F.coalesce(F.sum("n_groups"), F.lit(1)).alias("n_groups"),
            F.sum("n_log_n").alias("n_log_n"),
        )
        .selectExpr(
            *("cand_id", "n_group", "n_majority", "n_groups"),
            "if(n_majority < n_group, n_groups * n_group * log2(n_group) - n_log_n, 0D) AS bits",
        )
    )


def _summarize_block(block: Block, path: Side, weight: str | None) -> dict[str, object]:
    """Aggregate complete groups by shape, or partial groups by key if partitioned on the RHS."""
    lhs = path[:-1]
    pairs = block.groups(path)
    groups = block.groups(lhs)
    counts = pairs.sizes(block.cells.get(weight))
    majority_counts = np.zeros(groups.count, np.int64)
    np.maximum.at(majority_counts, pairs.parents, counts)
    summaries = {
        "n_group": np.bincount(pairs.parents, counts, groups.count).astype(np.int64),
        "n_majority": majority_counts,
        "n_log_n": np.bincount(
            pairs.parents, counts * np.log2(counts), groups.count
        ).astype(float),
    }
    if block.pivot not in lhs:
        return summaries | {"key": block.keys(lhs, groups.leaders)}
    grouped_by_shape = pa.table(summaries).group_by(
        ["n_group", "n_majority"], use_threads=False
    )
    shapes = grouped_by_shape.aggregate([("n_log_n", "sum"), ([], "count_all")])
    shapes = shapes.rename_columns({"n_log_n_sum": "n_log_n", "count_all": "n_groups"})
    return {name: shapes[name].to_numpy() for name in shapes.column_names}


def score_shapes(shapes: DataFrame) -> DataFrame:
    """Compute :func:`~rulesift.operators.scoring.soft_scores` from :func:`group_shapes` output."""
    group_size = F.col("n_group")
    majority_count = F.col("n_majority")
    n_groups = F.col("n_groups")
    return shapes.groupBy("cand_id").agg(
        F.sum(n_groups).alias("n_groups"),
        F.max(majority_count).alias("n_peak"),
        (F.max(majority_count) / F.max(group_size)).alias("p_peak"),
        F.min(majority_count / group_size).alias("p_min"),
        F.sum(n_groups * group_size).alias("n_rows"),
        F.sum(n_groups * (group_size - majority_count)).alias("n_off"),
    )
