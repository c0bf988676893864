"""Find candidates with a high peak score without counting the RHS values of every group.

A peak of at least ``tau`` can only occur in a group nearly as large as the largest one. A score
below 1 also requires at least one row beyond the peak, so small groups can be ignored. Groups with
a rare value are counted within their block, and each block emits only its largest groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Dependency
from rulesift.functions.text import quoted
from rulesift.operators.blocks import Block, EncodedTable, Side, can_contain_groups
from rulesift.operators.columns import WEIGHT_COL
from rulesift.operators.contingency import (
    expand_candidates,
    get_group_key,
    get_group_key_names,
)
from rulesift.operators.skew import lookup_join
from rulesift.sources.scratch import materialize
from rulesift.sources.tables import create_local_table


def _is_large[Sizes: (Column, np.ndarray)](size: Sizes, tau: float) -> Sizes:
    return size / (size + 1) >= tau


def _find_peak_candidate_groups(
    table: EncodedTable, sides: Sequence[Side], tau: float
) -> tuple[DataFrame, dict[int, Dependency]]:
    """Return the groups that may contain a high peak, with ``n_largest``, and each LHS with any.

    Group key values are returned as hashes.
    """
    groupings = [Dependency(lhs, lhs[0]) for lhs in sides]
    key_cols = get_group_key_names(groupings)

    def compute_group_sizes(block: Block) -> Iterator[dict]:
        for lhs_id, lhs in enumerate(sides):
            if (
                can_contain_groups(block.codings, block.pivot, lhs)
                and (groups := block.groups(lhs)).count
            ):
                row_indices, sizes = groups.leaders, groups.sizes(
                    block.cells[WEIGHT_COL]
                )
                if block.pivot is not None:
                    is_candidate = _is_large(sizes, tau) & (sizes / sizes.max() >= tau)
                    row_indices, sizes = row_indices[is_candidate], sizes[is_candidate]
                hashes = (
                    block.codings[name].decode(block.cells[name][row_indices])
                    for name in lhs
                )
                yield dict(zip(key_cols, (lhs_id, *hashes))) | {"n_group": sizes}

    schema = ", ".join(f"{name} long" for name in [*key_cols, "n_group"])
    rhs_by_lhs = dict.fromkeys(sides, ())
    group_size = F.col("n_group")
    frequent_df = (
        table.map_runs(rhs_by_lhs, compute_group_sizes, schema, [WEIGHT_COL])
        .repartition(*key_cols)
        .groupBy(*key_cols)
    )
    frequent_df = frequent_df.agg(F.sum(group_size).alias("n_group")).where(
        _is_large(group_size, tau)
    )
    large_groups_df = materialize(
        frequent_df.union(
            table.map_blocks(rhs_by_lhs, compute_group_sizes, schema, [WEIGHT_COL])
        )
    )
    max_sizes = dict(
        large_groups_df.groupBy("cand_id").agg(F.max(group_size)).collect()
    )

    large_groups_df = large_groups_df.withColumns(
        {name: F.coalesce(name, F.xxhash64(F.lit(""))) for name in key_cols[1:]}
    )
    max_sizes_df = create_local_table(
        large_groups_df.sparkSession, max_sizes.items(), "cand_id long, n_largest long"
    )
    peak_groups_df = large_groups_df.join(F.broadcast(max_sizes_df), "cand_id").where(
        group_size / F.col("n_largest") >= tau
    )
    return peak_groups_df, {lhs_id: groupings[lhs_id] for lhs_id in max_sizes}


def find_high_peak_dependencies(
    table: EncodedTable, tau: float, candidates: Sequence[Dependency]
) -> dict[Dependency, float]:
    """Return the score of each candidate with ``tau <= p_peak < 1`` on the weighted ``table``."""
    candidate_lhs = [table.side(dep.lhs) for dep in candidates]
    lhs_ids = {lhs: lhs_id for lhs_id, lhs in enumerate(sorted(set(candidate_lhs)))}
    peak_groups_df, active_lhs = _find_peak_candidate_groups(table, list(lhs_ids), tau)

    rhs_cols = sorted({dep.rhs for dep in candidates})
    candidates_df = create_local_table(
        table.rows.sparkSession,
        [
            (lhs_ids[candidate_lhs[i]], i, rhs_cols.index(dep.rhs))
            for i, dep in enumerate(candidates)
        ],
        "side long, cand_id long, place int",
    )
    packed_df = table.rows.withColumn("_rights", F.array(*map(quoted, rhs_cols)))
    observations_df = expand_candidates(packed_df, active_lhs, [WEIGHT_COL, "_rights"])
    key_cols = get_group_key(observations_df)
    peaks_df = (
        lookup_join(
            observations_df.withColumns({c: F.xxhash64(c) for c in key_cols[1:]}),
            peak_groups_df,
            key_cols,
        )
        .withColumnRenamed("cand_id", "side")
        .join(F.broadcast(candidates_df), "side")
        .groupBy(*key_cols, "n_largest", F.get("_rights", F.col("place")))
        .agg(F.sum(WEIGHT_COL).alias("n_rows"))
        .groupBy("cand_id")
        .agg(F.max(F.col("n_rows") / F.col("n_largest")))
    )
    return {
        candidates[cand_id]: peak
        for cand_id, peak in peaks_df.collect()
        if tau <= peak < 1
    }
