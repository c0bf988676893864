"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``a`` and each prefix of ``b``."""
    row = np.zeros(len(b) + 1, np.int32)
    for symbol in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == symbol)))
    return row


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    return int(np.append(a[:n] != b[:n], True).argmax())


def _align(a: np.ndarray, b: np.ndarray, offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
    yield from range(offset, offset + prefix_len)
    inner_a = a[prefix_len : len(a) - suffix_len]
    inner_b = b[prefix_len : len(b) - suffix_len]
    if len(inner_a) == 1 and inner_a[0] in inner_b:
        yield offset + prefix_len
    elif len(inner_a) > 1 and len(inner_b):
        mid = len(inner_a) // 2
        forward_lengths = _lengths(inner_a[:mid], inner_b)
        backward_lengths = _lengths(inner_a[mid:][::-1], inner_b[::-1])[::-1]
        split = int((forward_lengths + backward_lengths).argmax())
        yield from _align(inner_a[:mid], inner_b[:split], offset + prefix_len)
        yield from _align(inner_a[mid:], inner_b[split:], offset + prefix_len + mid)
    yield from range(offset + len(a) - suffix_len, offset + len(a))


def aligned_positions(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[int]:
    """Return the positions in ``source`` of a longest common subsequence with ``target``."""
    target_items = set(target)
    positions = [
        position for position, item in enumerate(source) if item in target_items
    ]
    item_ids = {source[position]: position for position in positions}
    a = [item_ids[source[position]] for position in positions]
    b = [item_ids[item] for item in target if item in item_ids]
    if a == b:
        return positions
    return [positions[index] for index in _align(np.array(a), np.array(b), 0)]
