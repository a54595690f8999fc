"""Exact Jaccard similarity of sets, each serialized as the bytes of its distinct 64-bit terms."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_segment_ids, salted_hash
from millrace.llm.frames import settle
from millrace.llm.linking import verified_components
from millrace.llm.tallies import (
    TALLY_SCHEMA,
    compute_corpus_totals,
    build_tally_row,
    unpack_totals,
)

_COLUMNS_PER_CHUNK = 1 << 13
_TERMS_PER_TALLY, _MIN_TALLIES = 1 << 19, 32


def jaccard_components(
    neighbours: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Run :func:`millrace.llm.linking.verified_components` with a Jaccard ``threshold``."""
    verify_fn = partial(jaccard_at_least, threshold)
    slack_fn = partial(overlap_slack, threshold)
    return verified_components(neighbours, sets, verify_fn, slack_fn)


def jaccard_at_least(threshold: float, sets: list[bytes]) -> np.ndarray:
    """Return a boolean matrix marking the pairs with Jaccard similarity of at least ``threshold``.

    The sets must be non-empty. Overlaps are computed by multiplying the incidence matrix of shared
    terms by its transpose.
    """
    terms, sizes = _decode_term_sets(sets)
    _, columns, doc_freqs = np.unique(terms, return_inverse=True, return_counts=True)
    is_shared = doc_freqs > 1
    n_shared = is_shared.sum()
    entry_mask = is_shared[columns]
    rows = lengths_to_segment_ids(sizes)[entry_mask]
    columns = (is_shared.cumsum() - 1)[columns[entry_mask]]
    overlap = np.diag(sizes - np.bincount(rows, minlength=len(sets))).astype(float)
    for start in range(0, n_shared, _COLUMNS_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_CHUNK, n_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    return overlap / (sizes[:, None] + sizes - overlap) >= threshold


def overlap_slack(threshold: float, sets: DataFrame) -> DataFrame:
    """Compute the ``slack`` of each ``node`` that could match a node with a different ``label``.

    Terms unique to one label cannot overlap across labels. Sets with too many such terms cannot
    reach ``threshold`` and are pruned, which excludes texts that only share a template. Two sets of
    sizes ``m`` and ``n`` need an overlap of ``(m + n) * threshold / (1 + threshold)``. Slack is a
    set's shared term count minus the overlap required for two sets of its size, so the slacks of a
    similar pair sum to at least zero.
    """

    def compute_slack(block: pa.Table, totals: pa.Table) -> pa.Table:
        keys, sizes = _build_count_keys(block)
        (doc_freqs,) = unpack_totals(totals)
        global_freqs, label_freqs = doc_freqs[
            np.unique(keys, return_inverse=True)[1]
        ].reshape(2, -1)
        # Add 0.5 so rounding errors cannot prune a pair that is exactly at the threshold.
        max_overlap = (
            np.bincount(lengths_to_segment_ids(sizes), global_freqs > label_freqs) + 0.5
        )
        slack = max_overlap - 2 * sizes * threshold / (1 + threshold)
        slack_table = pa.table({"node": block["node"], "slack": slack})
        return slack_table.filter(max_overlap >= threshold * sizes)

    sets = settle(sets)
    n_terms = sets.agg(F.sum("bytes")).first()[0] // 8
    n_blocks = max(n_terms // _TERMS_PER_TALLY, _MIN_TALLIES)
    blocks = sets.withColumn("block", F.pmod("node", F.lit(n_blocks))).groupBy("block")
    totals_df = compute_corpus_totals(
        blocks.applyInArrow(_count_block_terms, TALLY_SCHEMA), n_terms
    )
    return blocks.cogroup(totals_df.groupBy("tally")).applyInArrow(
        compute_slack, "node bigint, slack double"
    )


def _decode_term_sets(sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(sets), np.uint64), np.array(
        [len(payload) // 8 for payload in sets]
    )


def _build_count_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the count keys (raw terms followed by label-salted terms) and the set sizes."""
    terms, sizes = _decode_term_sets(block["payload"].to_pylist())
    return (
        np.append(terms, salted_hash(terms, block["label"].to_numpy().repeat(sizes))),
        sizes,
    )


def _count_block_terms(block: pa.Table) -> pa.Table:
    keys, _ = _build_count_keys(block)
    return pa.Table.from_batches(
        [build_tally_row(block["block"][0].as_py(), keys, [np.ones(len(keys))])]
    )
