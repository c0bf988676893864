"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Each feature and each selected feature pair has a lookup table over its bins. The tables are
learned by cyclic boosting: each step fits a shallow tree and applies a small update to one table.
A score is the sum of one entry per table, which makes the model interpretable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

N_BINS = 128

# Number of adjacent bins per feature that are merged in an interaction table.
_PAIR_BIN_MERGE_FACTOR = 8
_PAIR_BINS = N_BINS // _PAIR_BIN_MERGE_FACTOR

_L2_PENALTY = 2.0
_MAX_LEAVES = 3


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps a feature index or pair to per-bin log-odds contributions."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[_get_cell_indices(bins, term)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value."""
    distinct = np.unique(values)
    if len(distinct) <= N_BINS:
        return (distinct[:-1] + distinct[1:]) / 2
    quantiles = np.quantile(values, np.arange(1, N_BINS) / N_BINS, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(splits, column)
        for splits, column in zip(edges, features.T, strict=True)
    ]


def _get_cell_indices(bins: Sequence[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
    """Return each row's index into the lookup table for ``term``."""
    if len(term) == 1:
        return bins[term[0]]
    return (
        bins[term[0]] // _PAIR_BIN_MERGE_FACTOR * _PAIR_BINS
        + bins[term[1]] // _PAIR_BIN_MERGE_FACTOR
    )


def _build_histogram(
    cell_indices: np.ndarray,
    n_cells: int,
    labels: np.ndarray,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Sum the residuals (negative gradients) and their variances (Hessians) per cell."""
    weights = (labels - probabilities, probabilities * (1 - probabilities))
    return np.stack([np.bincount(cell_indices, weight, n_cells) for weight in weights])


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _fit_feature_tree(sums: np.ndarray) -> np.ndarray:
    """Greedily fit a shallow tree on one feature and return its prediction for each bin."""
    prefix_sums = np.concatenate([np.zeros((2, 1)), sums.cumsum(axis=1)], axis=1)
    splits = [0, N_BINS]
    for _ in range(_MAX_LEAVES - 1):
        gains = np.full(N_BINS, -np.inf)
        for low, high in pairwise(splits):
            total = prefix_sums[:, [high]] - prefix_sums[:, [low]]
            left = prefix_sums[:, low + 1 : high] - prefix_sums[:, [low]]
            gains[low + 1 : high] = _gain(left) + _gain(total - left) - _gain(total)
        splits = sorted([*splits, int(gains.argmax())])
    return np.repeat(_newton_step(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _compute_quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for every combination of split points on a feature pair."""
    prefix_sums = sums.reshape(2, _PAIR_BINS, _PAIR_BINS).cumsum(axis=1).cumsum(axis=2)
    top = prefix_sums[:, :, -1:]
    left = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    return np.stack(
        [
            prefix_sums,
            top - prefix_sums,
            left - prefix_sums,
            total - top - left + prefix_sums,
        ],
        axis=1,
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature of a pair and return its per-cell predictions."""
    quadrants = _compute_quadrant_sums(sums)
    row, column = divmod(int(_gain(quadrants).sum(axis=0).argmax()), _PAIR_BINS)
    rows, columns = np.divmod(np.arange(_PAIR_BINS**2), _PAIR_BINS)
    return _newton_step(quadrants[:, :, row, column])[
        2 * (rows > row) + (columns > column)
    ]


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 60,
    n_pairs: int = 6,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit main effects for all features, then the interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)

    def boost(
        terms: Sequence[tuple[int, ...]],
        n_cells: int,
        fit_tree: Callable[[np.ndarray], np.ndarray],
        n_cycles: int,
    ) -> dict[tuple[int, ...], np.ndarray]:
        cell_indices = {term: _get_cell_indices(bins, term) for term in terms}
        tables = {term: np.zeros(n_cells) for term in terms}
        for term in [*terms] * n_cycles:
            sums = _build_histogram(
                cell_indices[term], n_cells, labels, _sigmoid(log_odds)
            )
            step = learning_rate * fit_tree(sums)
            tables[term] += step
            log_odds[:] += step[cell_indices[term]]
        return tables

    main_effects = boost(
        [(feature,) for feature in range(len(edges))],
        N_BINS,
        _fit_feature_tree,
        n_rounds,
    )
    probabilities = _sigmoid(log_odds)

    def score_interaction(pair: tuple[int, ...]) -> float:
        sums = _build_histogram(
            _get_cell_indices(bins, pair), _PAIR_BINS**2, labels, probabilities
        )
        return _gain(_compute_quadrant_sums(sums)).sum(axis=0).max()

    top_pairs = sorted(
        combinations(range(len(edges)), 2), key=score_interaction, reverse=True
    )[:n_pairs]
    interactions = boost(top_pairs, _PAIR_BINS**2, _fit_interaction_tree, n_rounds // 2)
    return AdditiveModel(edges, intercept, main_effects | interactions)
