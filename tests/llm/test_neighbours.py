"""Tests for nearest neighbour search, checked against brute-force inner products."""

import math

import numpy as np
import pytest

from rulesift.llm import nearest_neighbours
from rulesift.llm.projected_tree import ProjectedTree, chi_square_quantile
from rulesift.sources.tables import create_local_table
from tests.llm.samples import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_early_termination_skips_most_vectors_in_clustered_shard():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 32)).repeat(100, axis=0) + 0.1 * rng.normal(
        size=(5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[::50]
    tree = ProjectedTree(vectors, n_projections=12, seed=0)
    query_idx, row_idx, _, n_verified = tree.search(
        queries, 10, chi_square_quantile(0.97, 12)
    )
    nearest = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (nearest[query_idx] == row_idx[:, None]).sum() >= 0.95 * nearest.size
    assert n_verified.mean() < 0.15 * len(vectors)


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24)) * rng.lognormal(0, 0.5, (2000, 1))
    df = create_local_table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = nearest_neighbours(df, df, k=10, rows_per_task=900).toPandas()
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    kth_scores = np.sort(products, axis=1)[:, -10]
    assert len(result) == 20_000
    assert result.score.to_numpy() == pytest.approx(
        products[result.query_id, result.vec_id]
    )
    assert (
        products[result.query_id, result.vec_id] >= kth_scores[result.query_id]
    ).mean() >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = create_local_table(
        spark, [(n, [0.1, 0.7, -0.3]) for n in range(900)], VECTORS_SCHEMA
    )
    result = nearest_neighbours(df, df.where("vec_id = 1"), k=3, rows_per_task=400)
    assert [(row["rank"], row.vec_id) for row in result.collect()] == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 9.0],
        [math.nan, 9.0],
        [math.inf, 9.0],
        [0.0] * 3,
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (20, [9.0]),
    ]
    df = with_clashing_columns(create_local_table(spark, rows, VECTORS_SCHEMA))
    assert sorted(map(tuple, nearest_neighbours(df, df).collect())) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -3.0),
    ]


def test_empty_vectors_or_queries(spark):
    empty_df, one_row_df = (
        create_local_table(spark, rows, VECTORS_SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert (
        nearest_neighbours(empty_df, one_row_df).isEmpty()
        and nearest_neighbours(one_row_df, empty_df).isEmpty()
    )
