"""Vectorized word operations on batches of text, using flat arrays to avoid per-word loops.

A ragged array is a flat array plus ``offsets``: row ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of ``strings`` as a ragged array."""
    _, offsets_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    if len(binary) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per row."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_nonempty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings into a ragged array, dropping empty strings."""
    flat = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    is_nonempty = pc.binary_length(flat).to_numpy() > 0
    return (
        (flat, offsets)
        if is_nonempty.all()
        else (flat.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words as a ragged array."""
    return flatten_nonempty(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, processing it in 8-byte blocks."""
    data, offsets = to_utf8_bytes(strings)
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    hashes = mix64(block_view[offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    multiblock_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multiblock_indices] - 1) // 8
    string_indices = np.repeat(multiblock_indices, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = block_view[offsets[string_indices] + block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[string_indices] - block_offsets, 8)]
    np.add.at(
        hashes, string_indices, mix64(mix64(blocks) + block_offsets.view(np.uint64))
    )
    return mix64(hashes + lengths.view(np.uint64))


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams as a ragged array.

    A text with fewer than ``n`` words yields one hash covering all of them. A text with no words
    yields none.
    """
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n - 1), 0)
    rolling_hashes = padded[: max(len(padded) - n + 1, 0)].copy()
    for shift in range(1, n):
        rolling_hashes *= _MIX_2
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_ngrams = np.maximum(n_words - n + 1, n_words > 0)
    starts = offsets[:-1] + (n - 1) * np.arange(len(n_words))
    return mix64(rolling_hashes[concat_ranges(starts, n_ngrams)]), lengths_to_offsets(
        n_ngrams
    )


class WordCache:
    """Cache for an expensive function that maps words to arrays, keyed by word hash.

    ``compute`` takes distinct words and returns a ragged array. The cache is cleared on the next
    call once it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        dtype: np.typing.DTypeLike,
        max_bytes: int = 56 << 20,
    ) -> None:
        self._compute = compute
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.uint32)
        self._values = np.zeros(0, self._dtype)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        values, offsets = self._compute(words)
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes, self._starts, self._lengths, self._values = (
            np.insert(self._hashes, insert_indices, hashes),
            np.insert(self._starts, insert_indices, len(self._values) + offsets[:-1]),
            np.insert(self._lengths, insert_indices, np.diff(offsets)),
            np.concatenate([self._values, values.astype(self._dtype)]),
        )

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``words`` as a ragged array, computing any cache misses."""
        if 2 * self._hashes.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        codes, unique_hashes = pd.factorize(hash_strings(words), sort=True)
        cache_indices = np.searchsorted(self._hashes, unique_hashes)
        is_miss = cache_indices == len(self._hashes)
        is_miss[~is_miss] = (
            self._hashes[cache_indices[~is_miss]] != unique_hashes[~is_miss]
        )
        if is_miss.any():
            word_indices = np.empty(len(unique_hashes), np.int64)
            word_indices[codes] = np.arange(len(codes))
            self._learn(unique_hashes[is_miss], words.take(word_indices[is_miss]))
            cache_indices += lengths_to_offsets(is_miss)[:-1]
        starts = self._starts[cache_indices].astype(np.int64)[codes]
        lengths = self._lengths[cache_indices].astype(np.int64)[codes]
        return self._values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
