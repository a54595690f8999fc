"""Tokenisation and shingling of UTF-8 text batches, using arrays instead of Python strings."""

import string
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    salted_hash,
)

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

# Term counting stores the text index in the high bits of each hash.
_TEXT_BITS = 12
MAX_TEXTS = 1 << _TEXT_BITS


class Words(NamedTuple):
    """A tokenised batch. ``data`` holds the concatenated texts, each followed by a newline."""

    data: bytes
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def runs_between(self, delimiters: bytes) -> np.ndarray:
        """Return the word offsets of segments separated by newlines or any of ``delimiters``."""
        positions = np.flatnonzero(_byte_mask(self.data, delimiters + b"\n"))
        return np.unique(np.append(np.searchsorted(self.starts, positions), 0))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``length``-byte prefix hashes of words longer than that prefix."""
        word_indices = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[word_indices]
        return word_indices, salted_hash(
            _hash_bytes(self.data.lower(), starts, starts + length), length
        )

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within each text."""
        base_offsets = self.text_starts[
            np.searchsorted(self.text_starts, byte_offsets, "right") - 1
        ]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        return (
            byte_offsets
            - base_offsets
            - np.searchsorted(continuation_offsets, byte_offsets)
            + np.searchsorted(continuation_offsets, base_offsets)
        )


def split_words(texts: list[bytes], separators: bytes = WHITESPACE) -> Words:
    """Split texts on ``separators`` and hash each word, ignoring ASCII case."""
    data = b"\n".join(texts) + b"\n"
    boundaries = np.flatnonzero(np.diff(_byte_mask(data, separators), prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    hashes = _hash_bytes(data.lower(), starts, ends)
    return Words(
        data, text_starts, np.searchsorted(starts, text_starts), starts, ends, hashes
    )


def hash_phrases(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a rolling hash for each range of word ``hashes``, in constant time per range."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count for each range.

    A non-empty range with fewer than ``width`` words produces one shingle.
    """
    lengths = ends - starts
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingle_starts = concat_ranges(starts, counts)
    shingle_ends = shingle_starts + np.repeat(np.minimum(lengths, width), counts)
    return hash_phrases(hashes, shingle_starts, shingle_ends), counts


def shingle_bags(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, hash and frequency per distinct shingle, for up to ``MAX_TEXTS`` texts."""
    words = split_words(texts)
    terms, counts = hash_shingles(
        words.hashes, words.offsets[:-1], words.offsets[1:], width
    )
    keys = np.sort(
        lengths_to_segment_ids(counts).astype(np.uint64) << 64 - _TEXT_BITS
        | terms >> _TEXT_BITS
    )
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return (
        (keys >> 64 - _TEXT_BITS).astype(np.int64),
        mix64(keys << _TEXT_BITS),
        np.diff(run_offsets),
    )


def _byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in target_bytes for code in range(256))), bool
    )


def _hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return salted_hash(
            mix64(uint64_view[positions] << excess_bits), remaining_bytes
        )

    hashes = hash_chunks(starts, ends - starts)
    long_indices = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_indices] - starts[long_indices] - 1) // 8
    positions = np.repeat(starts[long_indices], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_hashes = hash_chunks(
        positions, np.repeat(ends[long_indices], tail_counts) - positions
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes
