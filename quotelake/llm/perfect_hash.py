"""A minimal perfect hash function for 128-bit keys, using about three bits per key.

Each level is a bit array marking the keys that hashed without collision; the rest move to the next
level. See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from quotelake.llm.arrays import lengths_to_bounds
from quotelake.llm.hashing import mix64

_KEYS_PER_WORD = 32


class PerfectHash(NamedTuple):
    """``bits`` holds all levels as 64-bit words; ``levels`` holds each level's word offsets."""

    bits: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> Self:
        """Build the hash function from distinct keys, given as unsigned 64-bit halves."""
        levels = []
        while len(high):
            n_bits = 64 * -(-len(high) // _KEYS_PER_WORD)
            positions = _bit_positions(high, low, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        bits = np.concatenate([np.empty(0, np.uint64), *levels])
        return cls(bits, lengths_to_bounds([len(level) for level in levels]))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Map the n indexed keys to unique slots in [0, n); others get an arbitrary slot or -1."""
        prefix_popcounts = lengths_to_bounds(np.bitwise_count(self.bits))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(pairwise(self.levels.tolist())):
            positions = _bit_positions(
                high[pending], low[pending], level, 64 * (end - start)
            )
            word_idx = start + (positions >> 6)
            prefix_bits = self.bits[word_idx] << (63 - (positions & 63)).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            ranks = prefix_popcounts[word_idx] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_bits: int
) -> np.ndarray:
    return (mix64(high ^ mix64(low + level)) % n_bits).astype(np.int64)
