"""A vectorised minimal perfect hash function using about four bits per key.

See Limasset et al., *Fast and Scalable Minimal Perfect Hashing for Massive Key Sets* (SEA 2017).
Each level hashes keys into a bit array. Keys without a collision set their bit, and colliding keys
move to the next, smaller level. A key's index is its rank: the number of set bits before its own.
"""

import numpy as np

from millrace.llm.arrays import mix64, lengths_to_offsets, salted_hash

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps a fixed set of 128-bit keys (rows of two integers) to consecutive indices from 0."""

    def __init__(self, level_sizes: list[int], bits: bytes):
        self.level_sizes, self.bits = level_sizes, bits
        self._words = np.frombuffer(bits, "<u8")
        self._ranks = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for ``keys``, which must be distinct."""
        level_sizes, bits = [], b""
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_positions(keys, len(level_sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            level_sizes.append(size)
            bits += np.packbits(is_unique, bitorder="little").tobytes()
            keys = keys[~is_unique[positions]]
        return cls(level_sizes, bits)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 64
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            ranks = self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return indices


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(salted_hash(keys[:, 0], level) ^ keys[:, 1]) % size).astype(np.int64)
