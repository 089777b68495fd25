"""A minimal perfect hash function for 128-bit keys, using about 3.3 bits per key.

Keys are hashed into a bit array with two bits per key. Keys that do not collide set their bit, and the rest are
rehashed into a smaller array at the next level. A key's slot is the number of set bits before its own (Limasset, Rizk,
Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets").
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from kithgraph.functions.arrays import mix64, counts_to_offsets

NO_SLOT = -1


def _hash_to_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high + level) + low) % size).view(np.int64)


class PerfectHash:
    """Maps the n keys it was built from one-to-one onto 0..n-1. Other keys get an arbitrary slot or ``NO_SLOT``."""

    def __init__(self, words: np.ndarray, level_bits: Sequence[int]):
        self.words, self.level_bits = words, level_bits
        self._ranks = counts_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build the hash function from the unsigned 64-bit halves of one or more distinct keys."""
        levels = []
        while len(high):
            size = 64 * (len(high) // 32 + 1)
            positions = _hash_to_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        return cls(
            np.packbits(np.concatenate(levels), bitorder="little").view("<u8"),
            [len(bits) for bits in levels],
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots = np.full(len(high), NO_SLOT)
        pending = np.arange(len(high))
        level_offset = 0
        for level, size in enumerate(self.level_bits):
            if not len(pending):
                break
            positions = level_offset + _hash_to_positions(
                high[pending], low[pending], level, size
            )
            prefix_bits = self.words[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots
