"""A minimal perfect hash function over 128-bit keys, using a cascade of bit arrays (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into twice as many bits and sets the bits hit by exactly one key. A key's slot is
the number of set bits before its own. This takes about 3.3 bits per key, and the keys are not stored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from homeworth.llm.arrays import lengths_to_offsets

_BITS_PER_KEY = 2


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    halves = keys.view(np.uint64)
    return (
        _splitmix64(halves[:, 0] ^ _splitmix64(halves[:, 1] + level)) % n_bits
    ).astype(np.int64)


class PerfectHash(NamedTuple):
    """The bit arrays of all levels packed into 64-bit ``words``, and the number of bits in each level."""

    level_sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from ``keys``, an (n, 2) array of 64-bit integers whose rows must be distinct."""
        levels = []
        while len(keys):
            n_bits = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), bits.view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n indexed keys to a unique slot in [0, n). Unknown keys map to -1 or an arbitrary slot."""
        rank_offsets = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, n_bits in enumerate(self.level_sizes.tolist()):
            word_idx, bit_idx = np.divmod(
                level_start + _bit_positions(keys[pending], level, n_bits), 64
            )
            word = self.words[word_idx]
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            found = (word & bit_mask) != 0
            slots[pending[found]] = (
                rank_offsets[word_idx] + np.bitwise_count(word & (bit_mask - 1))
            )[found]
            pending = pending[~found]
            level_start = level_start + n_bits
        return slots
