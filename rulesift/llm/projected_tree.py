"""Inner-product search in one shard, using a kd-tree over random projections (Sun et al., 2014).

An extra coordinate maps all vectors onto the unit sphere, where maximum inner product is equivalent
to minimum distance (Bachrach et al., 2014). A Gaussian projection to ``m`` dimensions scales a
squared distance by a chi-square variable with ``m`` degrees of freedom. The search terminates early
once the projected squared distance exceeds the k-th best true squared distance times that
variable's upper quantile: with the chosen confidence, any closer neighbour has already been seen.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np

_LEAF_SIZE = 256
_ROUNDING_TOLERANCE = 1e-12


def chi_square_cdf(x: float, dof: int) -> float:
    shape, half_x, total = dof / 2, x / 2, 0.0
    for n in count():
        term = math.exp(
            (shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1)
        )
        total += term
        if n > half_x and term < 1e-17:
            break
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        if chi_square_cdf(mid, dof) < probability:
            low = mid
        else:
            high = mid
    return high


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Return the row indices in each kd-tree leaf, splitting the widest dimension at its median."""
    stack, leaves = [np.arange(len(points))], []
    while stack:
        rows = stack.pop()
        if len(rows) <= _LEAF_SIZE:
            leaves.append(rows)
            continue
        split_dim = np.ptp(points[rows], axis=0).argmax()
        stack.extend(
            np.array_split(rows[np.argsort(points[rows, split_dim], kind="stable")], 2)
        )
    return leaves


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class ProjectedTree:
    """An inner-product search index over non-zero, finite ``vectors``."""

    def __init__(self, vectors: np.ndarray, n_projections: int, seed: int) -> None:
        self._vectors = vectors
        scaled = vectors / np.abs(vectors).max()
        self._scaled = scaled / math.sqrt(_squared_norms(scaled).max())
        extra_coord = np.sqrt(np.maximum(0, 1 - _squared_norms(self._scaled)))
        shape = (vectors.shape[1] + 1, n_projections)
        self._projection = np.random.default_rng(seed).standard_normal(shape)
        self._points = np.column_stack([self._scaled, extra_coord]) @ self._projection
        self._leaves = _leaves(self._points)

    def _leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        boxes = (
            (self._points[rows].min(0), self._points[rows].max(0))
            for rows in self._leaves
        )
        return np.column_stack(
            [_squared_norms(points - points.clip(*box)) for box in boxes]
        )

    def search(
        self, queries: np.ndarray, k: int, chi2_quantile: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and inner products of the top ``k`` hits, with ties.

        The fourth array holds the number of vectors verified per query. Each query visits leaves
        nearest first, doubling the number of leaves each round. Queries that visit the same leaf
        in a round are batched into one matrix product.
        """
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.sqrt(_squared_norms(unit_queries))[:, None]
        points = unit_queries @ self._projection[:-1]
        leaf_distances = self._leaf_distances(points)
        visit_round = np.log2(
            leaf_distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
        ).astype(int)

        top_k = np.full((len(queries), k), -np.inf)
        n_verified = np.zeros(len(queries), np.int64)
        hits = []
        for round_idx in range(visit_round.max() + 1):
            for leaf, rows in enumerate(self._leaves):
                radius_sq = chi2_quantile * (2 - 2 * top_k[:, 0]) + 1e-9
                active = np.flatnonzero(
                    (visit_round[:, leaf] == round_idx)
                    & (leaf_distances[:, leaf] <= radius_sq)
                )
                if not len(active):
                    continue
                partial_distances = (
                    _squared_norms(self._points[rows])
                    - 2 * points[active] @ self._points[rows].T
                )
                in_radius = (
                    partial_distances
                    <= (radius_sq[active] - _squared_norms(points[active]))[:, None]
                )
                cosines = np.where(
                    in_radius, unit_queries[active] @ self._scaled[rows].T, -np.inf
                )
                merged = np.partition(np.hstack([top_k[active], cosines]), -k, axis=1)
                top_k[active] = merged[:, -k:]
                n_verified[active] += in_radius.sum(axis=1)
                query_idx, row_idx = np.nonzero(
                    cosines > top_k[active, :1] - _ROUNDING_TOLERANCE
                )
                hits.append(
                    (active[query_idx], rows[row_idx], cosines[query_idx, row_idx])
                )

        query_idx, row_idx, hit_cosines = map(np.concatenate, zip(*hits, strict=True))
        is_top_k = hit_cosines > top_k[query_idx, 0] - _ROUNDING_TOLERANCE
        query_idx = query_idx[is_top_k]
        row_idx = row_idx[is_top_k]
        # Sum components in a fixed order so identical vectors get identical scores in every shard.
        scores = np.zeros(len(query_idx))
        for component in range(queries.shape[1]):
            scores += queries[query_idx, component] * self._vectors[row_idx, component]
        return query_idx, row_idx, scores, n_verified
