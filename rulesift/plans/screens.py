"""Cheap screening passes that prune candidates before they are verified on all rows.

A screen only rejects candidates, and only when it finds a counterexample. A missed violation
affects runtime, not correctness.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.dependency import Dependency
from rulesift.functions.text import quoted
from rulesift.operators.blocks import (
    BULK_OBSERVATIONS,
    ROWS_PER_BLOCK,
    EncodedTable,
    block_cells,
)
from rulesift.operators.columns import WEIGHT_COL
from rulesift.operators.contingency import expand_candidates, get_group_key
from rulesift.operators.sampling import SEED
from rulesift.plans.lattice import Lattice
from rulesift.plans.witnesses import refute
from rulesift.shipping import ship_package

BYTES_PER_HASH = 8

_BYTES_PER_BLOCK = 128 << 20
_MIN_BLOCKS = 4
_BLOCKS_PER_CORE = 4
_CANDIDATES_PER_TASK = 80_000
_MAX_TASKS = 256
_CLUSTERED_SAMPLES = 2
_MAX_CLUSTERINGS = 12
_LEFT_SIDES_PER_CLUSTERING = 16
_COLUMNS_PER_WORD = 15
_MAX_GROUP_SHARES = 32


def screen_by_blocks(
    rows: DataFrame,
    n_rows: int,
    n_bytes: int,
    lattice: Lattice,
    delta: int = 0,
    skip_missing: bool = False,
    clustered: bool = True,
) -> None:
    """Prune the candidates that have a counterexample in a sampled block of ``rows``.

    The table is always split into several blocks of bounded size, and a few per core are searched.
    The first pass uses random blocks. Two rows of a small group rarely land in the same random
    block, so the remaining candidates are checked again on blocks clustered by their
    highest-cardinality LHS column. Disable ``clustered`` if the verification step already
    partitions the rows that way.
    """
    ship_package(rows.sparkSession)
    n_cores = min(rows.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS)
    # When only equality matters, send hashes to the tasks; they are cheaper to transfer than text.
    expr_template = "{0}" if delta else "xxhash64({0})"
    if skip_missing:
        expr_template = f"if({{0}} = '', null, {expr_template})"
    values_df = rows.selectExpr(
        *(
            f"{expr_template.format(quoted(name))} AS c{col_idx}"
            for col_idx, name in enumerate(lattice.columns)
        )
    )
    n_blocks = _count_blocks(n_rows, n_bytes)

    n_shares = min(n_cores, math.ceil(len(lattice) / _CANDIDATES_PER_TASK))
    n_random_blocks = max(n_blocks, n_shares)
    shard_by_rhs = np.arange(len(lattice.columns))[None, :] % n_shares
    blocks = _build_random_blocks(
        values_df, n_random_blocks, min(n_random_blocks, n_cores)
    )
    n_distinct = _search(blocks, lattice, shard_by_rhs, n_shares, delta)

    cardinalities = np.array([n_distinct[name] for name in lattice.columns])
    pivots = np.where(lattice.members, cardinalities, -1).argmax(axis=1)
    is_unused = np.ones(len(lattice.columns), dtype=bool)
    for _ in range(_CLUSTERED_SAMPLES if clustered else 0):
        lhs_counts = (
            np.bincount(pivots[lattice.frontier_rows()], minlength=len(is_unused))
            * is_unused
        )
        top_pivots = np.argsort(-lhs_counts, kind="stable")[:_MAX_CLUSTERINGS]
        by = top_pivots[lhs_counts[top_pivots] >= _LEFT_SIDES_PER_CLUSTERING].tolist()
        if not by:
            break
        is_unused[by] = False
        shard_by_pivot = np.full(len(is_unused), -1)
        shard_by_pivot[by] = range(len(by))
        blocks_per_pivot = min(
            n_blocks, max(_MIN_BLOCKS, _BLOCKS_PER_CORE * n_cores // len(by))
        )
        blocks = _build_clustered_blocks(
            values_df, by, n_rows, n_blocks, blocks_per_pivot
        )
        _search(blocks, lattice, shard_by_pivot[pivots, None], len(by), delta)


class StoredScreen:
    """The random-block pass of :func:`screen_by_blocks`, sampled once and reused across lattices.

    Blocks are sampled from the encoded table, so screening never rescans the input.
    """

    def __init__(self, table: EncodedTable, n_rows: int) -> None:
        n_cores = table.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = _count_blocks(n_rows, BYTES_PER_HASH * n_rows * len(table.names))
        self._names = table.names
        self._n_drawn = min(n_blocks, n_cores, _MAX_TASKS)
        self._blocks = table.random_blocks(n_blocks, self._n_drawn, SEED)

    def __call__(self, lattice: Lattice) -> None:
        required_cols = (f"c{self._names.index(name)}" for name in lattice.columns)
        blocks = self._blocks.select("task", "n_rows", *required_cols)
        n_shares = min(self._n_drawn, math.ceil(len(lattice) / _CANDIDATES_PER_TASK))
        shard_by_rhs = np.arange(len(lattice.columns))[None, :] % n_shares
        partitioned_df = blocks.repartitionById(self._n_drawn, "task")
        _search(partitioned_df, lattice, shard_by_rhs, n_shares, 0, block_cells)


def _count_blocks(n_rows: int, n_bytes: int) -> int:
    return math.ceil(
        max(_MIN_BLOCKS, n_rows / ROWS_PER_BLOCK, n_bytes / _BYTES_PER_BLOCK)
    )


def _build_random_blocks(df: DataFrame, n_blocks: int, n_sampled: int) -> DataFrame:
    """Randomly split rows into ``n_blocks`` and keep the first ``n_sampled``, one per task."""
    assigned_df = df.withColumn("task", (F.rand(SEED) * n_blocks).cast("int"))
    return assigned_df.where(F.col("task") < n_sampled).repartitionById(
        n_sampled, "task"
    )


def _build_clustered_blocks(
    df: DataFrame, by: Sequence[int], n_rows: int, n_blocks: int, blocks_per_pivot: int
) -> DataFrame:
    """Assign each task one hash bucket of a column in ``by``, downsampling skewed buckets."""
    block_ids = [F.pmod(F.hash(f"c{col_idx}"), F.lit(n_blocks)) for col_idx in by]
    task_ids = [
        F.when(block_id < blocks_per_pivot, block_id * len(by) + shard_id)
        for shard_id, block_id in enumerate(block_ids)
    ]
    assigned_df = df.withColumn("task", F.explode(F.array(*task_ids))).where(
        "task IS NOT NULL"
    )
    task_sizes = assigned_df.groupBy("task").count().collect()
    fractions = {
        task_id: min(1.0, 1.5 * n_rows / n_blocks / size)
        for task_id, size in task_sizes
    }
    return assigned_df.sampleBy("task", fractions, SEED).repartitionById(
        blocks_per_pivot * len(by), "task"
    )


def _search(
    blocks: DataFrame,
    lattice: Lattice,
    share_of: np.ndarray,
    n_shares: int,
    delta: int,
    unpack: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> Counter[str]:
    """Prune refuted candidates and return each column's distinct count, summed over the blocks.

    ``share_of`` maps the lattice's rows or columns to ``n_shares`` shards, which are assigned to
    tasks round-robin.
    """
    members, shards = lattice.members, []
    for shard_id in range(n_shares):
        shard_mask = lattice.undecided & (share_of == shard_id)
        lhs_indices, rhs_indices = np.flatnonzero(
            shard_mask.any(axis=1)
        ), np.flatnonzero(shard_mask.any(axis=0))
        shards.append(
            (lhs_indices, rhs_indices, shard_mask[np.ix_(lhs_indices, rhs_indices)])
        )

    def search_block(block: pa.Table) -> pa.Table:
        shard_id = block["task"][0].as_py() % n_shares
        table = unpack(block.drop_columns("task"))
        lhs_indices, rhs_indices, pending = shards[shard_id]
        refuted = (
            refute(table, members[lhs_indices], rhs_indices, pending, delta)
            if pending.size
            else pending
        )
        n_distinct = [len(column.unique()) for column in table.columns]
        result = {
            "share": shard_id,
            "refuted": np.packbits(refuted).tobytes(),
            "n_values": n_distinct,
        }
        return pa.Table.from_pylist([result])

    schema = "share long, refuted binary, n_values array<long>"
    distinct_totals = Counter()
    for result in blocks.groupBy("task").applyInArrow(search_block, schema).collect():
        lhs_indices, rhs_indices, pending = shards[result.share]
        refuted = np.unpackbits(
            np.frombuffer(result.refuted, np.uint8), count=pending.size
        )
        lattice.undecided[np.ix_(lhs_indices, rhs_indices)] &= (
            refuted.reshape(pending.shape) == 0
        )
        distinct_totals.update(dict(zip(lattice.columns, result.n_values, strict=True)))
    return distinct_totals


def _get_undecided_lhs(lattice: Lattice) -> dict[int, Dependency]:
    """Return each LHS with undecided candidates as a trivial dependency, keyed by lattice row."""
    undecided_rows = np.flatnonzero(lattice.undecided.any(axis=1)).tolist()
    return {
        row: Dependency(lattice.lefts[row], lattice.lefts[row][0])
        for row in undecided_rows
    }


def screen_by_small_groups(
    rows: DataFrame, n_rows: int, lattice: Lattice, tau: float
) -> None:
    """Prune candidates with a violating group too small for its majority fraction to reach ``tau``.

    Aggregates once per LHS instead of once per candidate. Each row carries a four-bit hash of
    every column; if those bits vary within a group, so does the column. One such group is enough
    to refute a candidate, so large tables are checked on a sample of complete groups.
    """
    nibbles = [
        f"shiftleft(xxhash64({quoted(name)}) & 15, {4 * (col_idx % _COLUMNS_PER_WORD)})"
        for col_idx, name in enumerate(lattice.columns)
    ]
    words = {
        f"_word{start}": F.expr(" | ".join(nibbles[start : start + _COLUMNS_PER_WORD]))
        for start in range(0, len(nibbles), _COLUMNS_PER_WORD)
    }
    hashed_df = rows.withColumns(words)
    undecided_lhs = _get_undecided_lhs(lattice)
    observations_df = expand_candidates(hashed_df, undecided_lhs, [WEIGHT_COL, *words])
    if (
        n_buckets := min(
            _MAX_GROUP_SHARES, 1 + n_rows * len(undecided_lhs) // BULK_OBSERVATIONS
        )
    ) > 1:
        observations_df = observations_df.where(
            F.xxhash64(*get_group_key(observations_df)) % n_buckets == 0
        )
    group_size = F.col("n_group")
    varying_bits_df = (
        observations_df.groupBy(*get_group_key(observations_df))
        .agg(
            F.sum(WEIGHT_COL).alias("n_group"),
            *(F.bit_or(word).bitwiseXOR(F.bit_and(word)).alias(word) for word in words),
        )
        .where((group_size > 1) & ((group_size - 1) / group_size < tau))
        .groupBy("cand_id")
        .agg(*(F.bit_or(word) for word in words))
    )
    for row, *bitmasks in varying_bits_df.collect():
        for col_idx in range(len(lattice.columns)):
            word_idx, nibble_idx = divmod(col_idx, _COLUMNS_PER_WORD)
            if (bitmasks[word_idx] >> 4 * nibble_idx) & 15:
                lattice.undecided[row, col_idx] = False
