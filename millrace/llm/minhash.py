"""MinHash signatures for sets and multisets, with LSH banding."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    salted_hash,
)

# Poisson arrival times are integers so that the same point compares equal across documents.
_TICKS_PER_UNIT = 1 << 40


class Banding(NamedTuple):
    """LSH scheme of ``bands`` bands with ``rows`` values each. Candidate pairs share a band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, rows: int) -> "Banding":
        """Choose the fewest bands that achieve ``recall`` for pairs at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        miss_prob = 1 - threshold**rows
        return cls(
            math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1,
            rows,
        )

    @property
    def size(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    def buckets(self, signatures: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
        """Return each signature's band hashes, or an empty list where ``is_valid`` is false."""
        values = salted_hash(
            mix64(signatures[is_valid].astype(np.uint64)), np.arange(self.size)
        )
        hashes = values.reshape(-1, self.rows).sum(axis=1)
        return to_list_array(
            lengths_to_offsets(is_valid * self.bands), hashes.view(np.int64)
        )


def set_signatures(terms: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Compute MinHash signatures of length ``size``, where set i has ``counts[i] > 0`` terms."""
    starts = lengths_to_offsets(counts)[:-1]
    multipliers = salted_hash(np.ones(1, np.uint64), np.arange(size)) | 1
    return np.column_stack(
        [np.minimum.reduceat(terms * factor, starts) for factor in multipliers]
    )


def bag_signatures(
    bags: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_bags: int, size: int
) -> np.ndarray:
    """Compute signatures whose values collide with probability equal to weighted Jaccard similarity.

    See Ertl, *BagMinHash - Minwise Hashing Algorithm for Weighted Sets* (KDD 2018). Weights are
    integers, and each level from 1 to a term's weight has a rate-1 Poisson process whose points are
    assigned to random signature slots. Each slot keeps its earliest arrival time.

    Levels form a tree with branches 1, 2, 3-4, 5-8 and so on. Each branch runs one process at the
    combined rate of its levels and assigns points to levels by random bisection, so the number of
    processes is logarithmic in the weight. A process stops once it passes its signature's maximum
    value. All active processes in a batch advance together, drawing more points as they go.
    """
    n_branches = np.frexp(weights - 1)[1] + 1
    term_idx = lengths_to_segment_ids(n_branches)
    branch = concat_ranges(0, n_branches)
    offset = (1 << branch) >> 1
    width = (1 << branch) - offset
    bag, seed, limit = (
        bags[term_idx],
        salted_hash(terms[term_idx], branch),
        weights[term_idx] - offset,
    )
    elapsed = np.zeros(len(bag), np.int64)
    signatures = np.full((n_bags, size), np.iinfo(np.int64).max)
    n_drawn = 0
    while len(bag):
        stride = n_drawn // 2 + 1
        random_bits = salted_hash(
            seed, np.arange(n_drawn + 1, n_drawn + 1 + stride)[:, None]
        )
        intervals = -np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53)
        times = elapsed + (intervals * (_TICKS_PER_UNIT / width)).astype(
            np.int64
        ).cumsum(axis=0)
        random_bits = (mix64(random_bits) >> 1).view(np.int64)
        slot = (random_bits >> 32) * size >> 31
        level = random_bits & width - 1
        accepted = level < limit
        np.minimum.at(
            signatures.ravel(), (bag * size + slot)[accepted], times[accepted]
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag])
        bag, seed, width, limit, elapsed = (
            arr[active] for arr in (bag, seed, width, limit, times[-1])
        )
        n_drawn += stride
    return signatures
