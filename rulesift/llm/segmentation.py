"""Forward-backward sums over all segmentations of strings into vocabulary pieces (Kudo, 2018).

All strings in a batch are matched against a trie of the pieces together, one byte at a time. Every
single byte is a piece, so every string has a segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rulesift.llm import words

# Longer strings are split into runs of at most this many bytes. No piece crosses a run boundary.
MAX_RUN_LENGTH = 256


class _LatticeStep(NamedTuple):
    """The lattice edges that end at one depth, with their runs, nodes, pieces and weights."""

    ends: np.ndarray
    run: np.ndarray
    origin: np.ndarray
    piece: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


class PieceTrie:
    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: idx for idx, prefix in enumerate(prefixes)}
        self.children = np.zeros(256 * len(prefixes), np.min_scalar_type(len(prefixes)))
        for prefix in prefixes[1:]:
            self.children[256 * prefix_to_state[prefix[:-1]] + prefix[-1]] = (
                prefix_to_state[prefix]
            )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[prefix_to_state[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )


class Lattice:
    """The segmentation lattice of ``strings``, with a node at each byte boundary."""

    def __init__(self, trie: PieceTrie, strings: pa.Array) -> None:
        self._trie, self._n_strings = trie, len(strings)
        self._data, offsets = words.to_utf8_bytes(strings)
        n_runs = -(-np.diff(offsets) // MAX_RUN_LENGTH)
        string_idx = np.repeat(np.arange(len(strings)), n_runs)
        starts = offsets[string_idx] + MAX_RUN_LENGTH * words.concat_ranges(0, n_runs)
        lengths = np.minimum(MAX_RUN_LENGTH, offsets[string_idx + 1] - starts)
        longest_first = np.argsort(-lengths, kind="stable")
        self._string = string_idx[longest_first]
        self._starts = starts[longest_first]
        self._lengths = lengths[longest_first]
        # Nodes are numbered by depth and then by run; the runs that reach a depth come first.
        self._depths = words.lengths_to_offsets(
            np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        )
        self._last_nodes = self._depths[self._lengths] + np.arange(len(lengths))

    def _forward(
        self, log_probs: np.ndarray, log_alpha: np.ndarray
    ) -> Iterator[_LatticeStep]:
        """Fill ``log_alpha`` with each model's forward log probabilities, yielding each step."""
        run = origin = state = np.zeros(0, np.int64)
        for depth in range(len(self._depths) - 2):
            prev_start, start, stop = self._depths[depth : depth + 3]
            n_runs = stop - start
            is_active = run < n_runs
            active_runs = np.arange(n_runs)
            run = np.concatenate([run[is_active], active_runs])
            origin = np.concatenate([origin[is_active], prev_start + active_runs])
            state = np.concatenate([state[is_active], np.zeros(n_runs, np.int64)])
            next_bytes = self._data[self._starts[:n_runs] + depth]
            state = self._trie.children[256 * state + next_bytes[run]]
            prefix_matches = np.flatnonzero(state)
            run = run[prefix_matches]
            origin = origin[prefix_matches]
            state = state[prefix_matches].astype(np.int64)

            piece = self._trie.piece_at[state]
            full_matches = np.flatnonzero(piece >= 0)
            edge_run, edge_origin, piece = (
                run[full_matches],
                origin[full_matches],
                piece[full_matches],
            )
            # Rescale by the previous node's value to avoid floating-point underflow and overflow.
            log_scale = log_alpha[:, prev_start : prev_start + n_runs]
            terms = log_alpha.take(edge_origin, axis=1) + log_probs.take(piece, axis=1)
            weights = np.exp(terms - log_scale.take(edge_run, axis=1))
            totals = np.stack([np.bincount(edge_run, w, n_runs) for w in weights])
            log_alpha[:, start:stop] = log_scale + np.log(totals)
            yield _LatticeStep(
                start + edge_run, edge_run, edge_origin, piece, weights, totals
            )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log likelihoods with a row per string and a column per row of ``log_probs``."""
        log_alpha = np.zeros((len(log_probs), self._depths[-1]))
        for _ in self._forward(log_probs, log_alpha):
            pass
        per_run = log_alpha[:, self._last_nodes]
        return np.column_stack(
            [np.bincount(self._string, r, self._n_strings) for r in per_run]
        )

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, weighting strings by ``frequencies``."""
        steps = list(self._forward(log_probs[None], np.zeros((1, self._depths[-1]))))
        node_counts = np.zeros(self._depths[-1])
        piece_counts = np.zeros(len(log_probs))
        node_counts[self._last_nodes] = frequencies[self._string]
        for step in reversed(steps):
            edge_counts = (
                node_counts[step.ends] * step.weights[0] / step.totals[0][step.run]
            )
            node_counts[step.origin] += edge_counts
            np.add.at(piece_counts, step.piece, edge_counts)
        return piece_counts
