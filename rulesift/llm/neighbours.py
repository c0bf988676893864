"""Approximate nearest neighbours by inner product, for a set of queries against all vectors.

Vectors are hash-partitioned by id into bounded-size shards, and queries likewise into blocks, so
duplicate vectors do not cause skew. Each shard is indexed as a :class:`ProjectedTree` and searched
by each block. Only each shard's top-k results per query are shuffled and merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulesift.functions.text import quoted
from rulesift.llm.corpus import id_column
from rulesift.llm.projected_tree import ProjectedTree, chi_square_quantile
from rulesift.operators.skew import get_shuffle_partitions
from rulesift.shipping import ship_package

_QUERY_BATCH_SIZE = 1024
_VALID_VECTOR_FILTER = "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank in its group. ``groups`` must be sorted ascending."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and a matrix of the corresponding vectors."""
    table = table.sort_by("id")
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), flat.astype(np.float64).reshape(table.num_rows, -1)


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    n_projections: int,
    chi2_quantile: float,
    seed: int,
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _RESULT_SCHEMA.empty_table()
    (ids, vectors), (query_ids, queries) = _to_sorted_matrix(shard), _to_sorted_matrix(
        block
    )
    # Ties are broken by smaller id, so only the first k + 1 copies of a vector can be returned.
    _, group_ids = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    group_order = np.argsort(group_ids, kind="stable")
    keep_idx = group_order[_rank_within_groups(group_ids[group_order]) <= k]
    ids = ids[keep_idx]
    tree = ProjectedTree(vectors[keep_idx], n_projections, seed)

    batches = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_idx, row_idx, scores, _ = tree.search(
            queries[start:][:_QUERY_BATCH_SIZE], k + 1, chi2_quantile
        )
        hit_query_ids = query_ids[start + query_idx]
        neighbour_ids = ids[row_idx]
        order = np.lexsort((neighbour_ids, -scores, hit_query_ids))
        order = order[hit_query_ids[order] != neighbour_ids[order]]
        order = order[_rank_within_groups(hit_query_ids[order]) < k]
        batches.append(
            pa.record_batch(
                [hit_query_ids[order], neighbour_ids[order], scores[order]],
                _RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(batches, _RESULT_SCHEMA)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    n_projections: int = 12,
    rows_per_task: int = 8192,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` nearest neighbours per query.

    ``score`` is the double-precision inner product of the original vectors, with ties broken by
    smaller id. Each true neighbour is found with a probability of at least ``confidence``. A query
    never matches its own id and is compared only with vectors of the same dimension. Rows are
    ignored if the id is null, or the vector is null, empty, zero or has a null or non-finite
    component. Rows are deterministically deduplicated by id.
    """
    if k < 1 or n_projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and n_projections must be at least 1, and confidence between 0 and 1"
        )
    ship_package(vectors.sparkSession)
    chi2_quantile = chi_square_quantile(confidence, n_projections)

    def prepare_vectors(df: DataFrame) -> tuple[DataFrame, Column, Column]:
        """Return the cleaned rows, their partition id, and a column exploding all partition ids."""
        input_df = df.select(
            id_column(id_col).alias("id"), F.col(quoted(vector_col)).alias("vector")
        )
        n_partitions = max(1, math.ceil(input_df.count() / rows_per_task))
        deduplicated = (
            input_df.where(_VALID_VECTOR_FILTER)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        with_width = deduplicated.withColumn("width", F.size("vector"))
        partition_id = F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
        return (
            with_width,
            partition_id,
            F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))),
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, n_projections, chi2_quantile, seed)

    candidates, shard_id, all_shard_ids = prepare_vectors(vectors)
    valid_queries, block_id, all_block_ids = prepare_vectors(queries)
    group_keys = ["width", "shard", "block"]
    n_tasks = get_shuffle_partitions(vectors.sparkSession)
    shards = candidates.withColumn("shard", shard_id).withColumn("block", all_block_ids)
    blocks = valid_queries.withColumn("shard", all_shard_ids).withColumn(
        "block", block_id
    )
    shard_results = (
        shards.repartition(n_tasks, *group_keys)
        .groupBy(*group_keys)
        .cogroup(blocks.repartition(n_tasks, *group_keys).groupBy(*group_keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
