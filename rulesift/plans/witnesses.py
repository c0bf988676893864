"""Executor-side block screening: find row pairs that refute candidates.

A pair of rows refutes every candidate for which they match on the LHS and conflict on the RHS,
so a counterexample to one candidate usually eliminates thousands of others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_INITIAL_SAMPLE_ROWS = 2048
_MAX_SCORED_PAIRS = 256
_PAIRS_PER_WORD = 64


class _EncodedBlock:
    """Dictionary-encoded rows. Nulls are unknown and never match or conflict with any value."""

    def __init__(self, table: pa.Table, delta: int) -> None:
        encoded = [
            column.combine_chunks().dictionary_encode() for column in table.columns
        ]
        self.codes = np.stack(
            [column.indices.fill_null(-1).to_numpy() for column in encoded]
        )
        self.n_codes = [len(column.dictionary) + 1 for column in encoded]
        self.delta = delta
        self.outlines = (
            [_compute_string_signatures(column.dictionary) for column in encoded]
            if delta
            else []
        )

    def neighbours(self, lhs: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair consecutive row indices in each ``lhs`` group, using the first ``n_rows`` rows."""
        rows = np.flatnonzero((self.codes[lhs, :n_rows] >= 0).all(axis=0))
        key = np.zeros(len(rows), dtype=np.int64)
        n_keys = 1
        for column in lhs:
            if n_keys * self.n_codes[column] >= 1 << 63:
                key = np.unique(key, return_inverse=True)[1]
                n_keys = len(rows)
            codes = self.codes[column][:n_rows]
            key *= self.n_codes[column]
            key += codes if len(rows) == n_rows else codes[rows]
            n_keys *= self.n_codes[column]
        # Packing the row index into the key and sorting is several times faster than argsort.
        n_bits = n_rows.bit_length()
        if n_keys << n_bits >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        sorted_keys = np.sort(key << n_bits | rows)
        ties = np.flatnonzero(np.diff(sorted_keys >> n_bits) == 0)
        row_mask = (1 << n_bits) - 1
        return sorted_keys[ties] & row_mask, sorted_keys[ties + 1] & row_mask

    def agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_codes = self.codes[:, left]
        return (left_codes == self.codes[:, right]) & (left_codes >= 0)

    def clash(self, column: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs guaranteed to be more than ``delta`` edits apart in ``column``."""
        left_codes = self.codes[column][left]
        right_codes = self.codes[column][right]
        differs = (left_codes != right_codes) & (left_codes >= 0) & (right_codes >= 0)
        if not self.delta or not differs.any():
            return differs
        # One edit changes the length by at most one, and removes or adds at most one character.
        lengths, char_masks = self.outlines[column]
        return differs & (
            (np.abs(lengths[left_codes] - lengths[right_codes]) > self.delta)
            | (
                np.bitwise_count(char_masks[left_codes] & ~char_masks[right_codes])
                > self.delta
            )
            | (
                np.bitwise_count(char_masks[right_codes] & ~char_masks[left_codes])
                > self.delta
            )
        )


def _compute_string_signatures(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's length and its set of characters hashed into a 64-bit mask."""
    texts = [
        raw.decode(errors="replace")
        for raw in values.cast(pa.large_binary()).to_pylist()
    ]
    char_masks = [sum({1 << (ord(char) % 64) for char in set(text)}) for text in texts]
    return np.array([len(text) for text in texts]), np.array(
        char_masks, dtype=np.uint64
    )


def _pack_flags(flags: np.ndarray) -> np.ndarray:
    """Pack each row of up to 64 flags into a uint64 bitmask."""
    return (flags.astype(np.uint64) << np.arange(flags.shape[1], dtype=np.uint64)).sum(
        axis=1
    )


def refute(
    table: pa.Table,
    lhs_masks: np.ndarray,
    targets: np.ndarray,
    undecided: np.ndarray,
    delta: int,
) -> np.ndarray:
    """Return a mask of the candidates refuted by a pair of rows in ``table``.

    Like ``undecided``, the result has one row per LHS in ``lhs_masks`` and one column per target.
    """
    block = _EncodedBlock(table, delta)
    sample_sizes = sorted({min(_INITIAL_SAMPLE_ROWS, table.num_rows), table.num_rows})
    refuted = np.zeros_like(undecided)
    pending = undecided.copy()

    def mark_refuted(left: np.ndarray, right: np.ndarray, start: int) -> None:
        most_similar = np.argsort(-block.agree(left, right).sum(axis=0))[
            :_PAIRS_PER_WORD
        ]
        left, right = left[most_similar], right[most_similar]
        match_bits = np.append(_pack_flags(block.agree(left, right)), ~np.uint64(0))
        conflict_bits = _pack_flags(
            np.stack([block.clash(target, left, right) for target in targets])
        )
        # LHSs before ``start`` have already been processed.
        lhs_match_bits = np.bitwise_and.reduce(match_bits[lhs_columns[:, start:]])
        offsets = np.flatnonzero(lhs_match_bits)
        violated = (lhs_match_bits[offsets, None] & conflict_bits) != 0
        refuted[start + offsets] |= violated
        pending[start + offsets] &= ~violated

    column_indices = np.where(
        lhs_masks, np.arange(lhs_masks.shape[1]), lhs_masks.shape[1]
    )
    lhs_columns = np.sort(column_indices, axis=1)[
        :, : lhs_masks.sum(axis=1).max()
    ].T.copy()
    for lhs_idx in np.flatnonzero(pending.any(axis=1)):
        lhs = np.flatnonzero(lhs_masks[lhs_idx])
        for n_rows in sample_sizes:
            if not pending[lhs_idx].any():
                break
            left, right = block.neighbours(lhs, n_rows)
            for target_idx in np.flatnonzero(pending[lhs_idx]):
                conflicts = np.flatnonzero(
                    block.clash(targets[target_idx], left, right)
                )
                if len(conflicts) and pending[lhs_idx, target_idx]:
                    conflicts = conflicts[:: 1 + len(conflicts) // _MAX_SCORED_PAIRS]
                    mark_refuted(left[conflicts], right[conflicts], lhs_idx)
        if len(lhs) < len(lhs_columns) and pending[lhs_idx].any():
            pending[np.ix_(lhs_masks[:, lhs].all(axis=1), pending[lhs_idx].copy())] = (
                False
            )
    return refuted
