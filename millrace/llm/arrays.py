"""Executor-side NumPy helpers for hashing, ragged arrays and compact encoding.

A ragged array is a flat array with ``offsets``: segment ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa
import zstandard

# The SplitMix64 increment; its two multipliers are in `mix64`.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def salted_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash ``values``, producing an independent hash for each ``salt``."""
    return mix64(values + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Combine ragged arrays that share offsets into an Arrow list array of structs."""
    return to_list_array(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes so small values compress well."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = (
        np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    )
    return bytes([width]) + zstandard.compress(planes.T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<u8").ravel()
