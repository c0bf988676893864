"""A minimal perfect hash using layered bitmaps (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each layer hashes the remaining keys into a bitmap with two bits per key. A key with no collision
sets its bit, and colliding keys fall through to the next layer. A key's slot is the rank of its
bit, so ``n`` keys map to the slots ``0 .. n - 1`` using about 3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rulesift.llm.words import lengths_to_offsets, mix64


def _bit_positions(keys: np.ndarray, layer: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), layer, np.uint64)
    for column in keys.T:
        hashes = mix64(mix64(hashes) ^ column)
    return (hashes % n_bits).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash whose keys are the rows of a uint64 matrix."""

    layer_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over ``keys``, which must be distinct."""
        sizes, bits = [], b""
        while len(keys):
            if len(sizes) == 64:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_bits = 64 * (len(keys) // 32 + 1)
            positions = _bit_positions(keys, len(sizes), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            sizes.append(n_bits)
            bits += np.packbits(has_single_key, bitorder="little").tobytes()
            keys = keys[~has_single_key[positions]]
        return cls(sizes, bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        blocks = np.frombuffer(self.bits, "<u8")
        rank_offsets = lengths_to_offsets(np.bitwise_count(blocks))
        slots = np.full(len(keys), -1)
        unresolved, layer_offset = np.arange(len(keys)), 0
        for layer, n_bits in enumerate(self.layer_sizes):
            block, shift = np.divmod(
                layer_offset + _bit_positions(keys[unresolved], layer, n_bits), 64
            )
            bit = np.uint64(1) << shift.astype(np.uint64)
            found = blocks[block] & bit != 0
            ranks = rank_offsets[block] + np.bitwise_count(blocks[block] & (bit - 1))
            slots[unresolved[found]] = ranks[found]
            unresolved = unresolved[~found]
            layer_offset = layer_offset + n_bits
        return slots
