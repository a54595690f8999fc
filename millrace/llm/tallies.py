"""Corpus-wide counts for each text block's keys, shuffled as packed arrays.

One row per n-gram would shuffle several times the corpus size. Instead, each text block is
pre-aggregated into a tally: its sorted distinct keys and their counts. Tallies are split into
slices by key range, one task sums the slices of each range, and each slice receives the totals for
its keys in their original order. A hot key takes only one entry per tally. When there are too many
ranges to split a tally efficiently, slices are first merged into larger tallies over a narrower
range, which avoids tiny slices.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_offsets, pack, find_run_offsets, unpack
from millrace.llm.frames import settle

ENTRIES_PER_TASK = 1 << 20
FAN_OUT_BITS = 8

TALLY_SCHEMA = "tally bigint, keys binary, counts array<binary>"
_PARTITION_SCHEMA = "tally bigint, part bigint, keys binary, counts array<binary>"
_TOTALS_SCHEMA = "tally bigint, part bigint, counts array<binary>, n_counted bigint"


def build_tally_row(
    tally: int, keys: np.ndarray, weights: list[np.ndarray]
) -> pa.RecordBatch:
    """Build a ``TALLY_SCHEMA`` row by summing each array in ``weights`` per distinct key."""
    unique_keys, _, sums = _sum_by_key(keys, weights)
    return pa.RecordBatch.from_pylist(
        [{"tally": tally, **_pack_tally(unique_keys, sums)}]
    )


def compute_corpus_totals(tallies: DataFrame, max_entries: int) -> DataFrame:
    """Compute corpus-wide totals for each tally's keys, returning one row per slice.

    ``max_entries`` is an upper bound on the combined size of all tallies. Use :func:`unpack_totals`
    to reassemble the slices of one tally. Summing ``n_counted`` over all slices gives the number of
    distinct keys whose first count is nonzero.
    """
    parallelism = tallies.sparkSession.sparkContext.defaultParallelism
    return _aggregate_by_key_prefix(
        tallies,
        0,
        math.ceil(math.log2(max(max_entries / ENTRIES_PER_TASK, 4 * parallelism))),
    )


def unpack_totals(pieces: pa.Table) -> list[np.ndarray]:
    """Return one array of totals per count, aligned with the tally's sorted keys."""
    return _unpack_counts(pieces.sort_by("part"))


def _aggregate_by_key_prefix(
    tallies: DataFrame, prefix_bits: int, remaining_bits: int
) -> DataFrame:
    """Aggregate by the next key prefix bits, salting ranges that are too large for one task."""
    bits = math.ceil(remaining_bits / math.ceil(remaining_bits / FAN_OUT_BITS))
    prefix_bits = prefix_bits + bits
    remaining_bits = remaining_bits - bits
    n_salts = 1 << remaining_bits
    slices = tallies.mapInArrow(
        partial(_split_by_key_prefix, prefix_bits), _PARTITION_SCHEMA
    ).withColumn(
        "lane", F.col("part") * n_salts + F.pmod(F.xxhash64("tally"), F.lit(n_salts))
    )
    if n_salts == 1:
        return settle(
            slices.groupBy("lane").applyInArrow(_compute_leaf_totals, _TOTALS_SCHEMA)
        )
    slices = settle(slices)
    child_totals = _aggregate_by_key_prefix(
        slices.groupBy("lane").applyInArrow(_merge_partial_counts, TALLY_SCHEMA),
        prefix_bits,
        remaining_bits,
    )
    cogrouped = slices.groupBy("lane").cogroup(child_totals.groupBy("tally"))
    return settle(cogrouped.applyInArrow(_propagate_totals, _TOTALS_SCHEMA))


def _split_by_key_prefix(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys, counts = unpack(row["keys"]).cumsum(), [
                unpack(packed) for packed in row["counts"]
            ]
            prefixes = keys >> 64 - bits
            slices = [
                {"tally": row["tally"], "part": int(prefixes[start])}
                | _pack_tally(keys[start:end], [values[start:end] for values in counts])
                for start, end in pairwise(find_run_offsets(prefixes))
            ]
            yield pa.RecordBatch.from_pylist(slices)


def _merge_partial_counts(pieces: pa.Table) -> pa.Table:
    keys, _ = _unpack_keys(pieces)
    merged = build_tally_row(pieces["lane"][0].as_py(), keys, _unpack_counts(pieces))
    return pa.Table.from_batches([merged])


def _compute_leaf_totals(pieces: pa.Table) -> pa.Table:
    keys, offsets = _unpack_keys(pieces)
    _, inverse_indices, totals = _sum_by_key(keys, _unpack_counts(pieces))
    aligned_totals = [values[inverse_indices] for values in totals]
    return _build_totals_table(
        pieces, offsets, aligned_totals, np.count_nonzero(totals[0])
    )


def _propagate_totals(pieces: pa.Table, inner: pa.Table) -> pa.Table:
    keys, offsets = _unpack_keys(pieces)
    inverse_indices = np.unique(keys, return_inverse=True)[1]
    aligned_totals = [values[inverse_indices] for values in unpack_totals(inner)]
    return _build_totals_table(
        pieces, offsets, aligned_totals, inner["n_counted"].to_numpy().sum()
    )


def _build_totals_table(
    pieces: pa.Table, offsets: np.ndarray, totals: list[np.ndarray], n_counted: int
) -> pa.Table:
    counts = [
        [pack(values[start:end]) for values in totals]
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {
            "tally": pieces["tally"],
            "part": pieces["part"],
            "counts": counts,
            "n_counted": [int(n_counted)] + [0] * (len(pieces) - 1),
        }
    )


def _sum_by_key(
    keys: np.ndarray, weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list]:
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        inverse_indices,
        [np.bincount(inverse_indices, values).astype(np.uint64) for values in weights],
    )


def _pack_tally(keys: np.ndarray, counts: list[np.ndarray]) -> dict:
    """Pack keys and counts, delta-encoding the sorted keys to save space."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return {"keys": pack(deltas), "counts": [pack(values) for values in counts]}


def _unpack_keys(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [unpack(packed).cumsum() for packed in pieces["keys"].to_pylist()]
    return np.concatenate(keys), lengths_to_offsets(
        [len(slice_keys) for slice_keys in keys]
    )


def _unpack_counts(pieces: pa.Table) -> list[np.ndarray]:
    columns = zip(*pieces["counts"].to_pylist())
    return [np.concatenate([unpack(packed) for packed in column]) for column in columns]
