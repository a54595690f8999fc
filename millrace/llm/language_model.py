"""Score documents with an n-gram model smoothed by deleted interpolation.

See Jelinek and Mercer, *Interpolated Estimation of Markov Source Parameters from Sparse Data*
(1980). A token's probability interpolates the uniform distribution and the maximum-likelihood
estimate of each order. Weights are bucketed by the longest observed context and its frequency.
They are fitted by expectation-maximisation on held-out ("deleted") training documents, using counts
from the retained ones. The final model uses counts from all training documents.

The model is unpruned and stays distributed: each token block looks up only the counts it needs
(:mod:`millrace.llm.tallies`). Only the weights, a few values per bucket, are collected.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, pack, unpack
from millrace.llm.batches import pieces
from millrace.llm.frames import settle, text_bytes
from millrace.llm.tallies import (
    TALLY_SCHEMA,
    compute_corpus_totals,
    build_tally_row,
    unpack_totals,
)
from millrace.llm.words import split_words

BLOCK_BYTES = 1 << 22
MAX_ORDER = 5

_SCORED_ONLY, _RETAINED, _DELETED = range(3)
_START, _END = np.uint64(1), np.uint64(2)

# Held-out estimates are quantised on a logarithmic grid, one byte per order, so the size of each
# bucket's event table is bounded regardless of corpus size.
_STEPS_PER_BIT, _ZERO_STEP = 4, 255
_BUCKETS_PER_ORDER = 64
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-5


class ScoringResult(NamedTuple):
    """Scored documents and mixture weights, ordered from uniform to the highest n-gram order.

    ``weights[n, bits]`` applies when ``n`` is the highest order with an observed context and that
    context's count has bit length ``bits``.
    """

    documents: DataFrame
    weights: np.ndarray


class _CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of a training corpus."""

    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, training: Column, order: int = 3, deleted_one_in: int = 10
) -> ScoringResult:
    """Train a model on the rows where ``training`` is true and use it to score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended. Tokens are
    identified by 64-bit hashes. One in ``deleted_one_in`` training texts is held out to fit the
    weights; duplicate texts always land in the same split. The result has ``doc_id``,
    ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities: ``base_score`` under add-one unigrams and ``score`` under the model.

    Null or empty text yields only the end token, and long texts are not truncated. Every row is
    counted and returned separately, including duplicates and rows with a null id. A null
    ``training`` value is treated as false. With no training rows all scores are 0, and empty input
    returns no rows. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    is_held_out = F.pmod(F.xxhash64(text_bytes()), F.lit(deleted_one_in)) == 0
    role = F.when(training, F.when(is_held_out, _DELETED).otherwise(_RETAINED))
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        role.otherwise(_SCORED_ONLY).alias("role"),
        text_bytes().alias("text"),
    )
    blocks = settle(rows.mapInArrow(_tokenize, _TokenBlock.SCHEMA))
    sums = [
        F.sum(F.col(name)[role])
        for name in ("role_docs", "role_tokens")
        for role in range(3)
    ]
    n_blocks, *sizes = (size or 0 for size in blocks.agg(F.count("*"), *sums).first())
    n_docs, n_tokens = sizes[:3], sizes[3:]
    totals = [
        compute_corpus_totals(
            blocks.mapInArrow(partial(_count_ngrams, n), TALLY_SCHEMA), sum(n_tokens)
        )
        for n in range(1, order + 1)
    ]
    vocab_size = totals[0].agg(F.sum("n_counted")).first()[0] or 0
    by_order = [df.withColumn("n", F.lit(n)) for n, df in enumerate(totals, 1)]
    n_partitions = max(n_blocks, 1)
    block_totals = (
        reduce(DataFrame.union, by_order)
        .repartition(n_partitions, "tally")
        .groupBy("tally")
    )
    cogrouped = (
        blocks.repartition(n_partitions, "block").groupBy("block").cogroup(block_totals)
    )

    retained_stats = _CorpusStats(n_docs[_RETAINED], n_tokens[_RETAINED], vocab_size)
    events = cogrouped.applyInArrow(
        lambda block, counts: _count_held_out_events(
            block, counts, order, retained_stats
        ),
        "cell bigint, count bigint",
    )
    weights = _build_weight_table(_fit_bucket_weights(events, order, vocab_size), order)

    training_stats = _CorpusStats(
        sum(n_docs[_RETAINED:]), sum(n_tokens[_RETAINED:]), vocab_size
    )
    scored = cogrouped.applyInArrow(
        lambda block, counts: _score_block(
            block, counts, order, training_stats, weights
        ),
        "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, score double",
    )
    return ScoringResult(
        settle(scored), weights.reshape(order + 1, _BUCKETS_PER_ORDER, order + 1)
    )


def fit_mixture(
    estimates: np.ndarray, counts: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation to events with frequencies ``counts``.

    ``estimates`` has one row per event and one column per component. ``initial_weights`` also acts
    as one pseudo-observation, so no active weight drops to zero.
    """
    weights = initial_weights
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + initial_weights
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


class _TokenBlock:
    """Tokens of consecutive documents, decoded from a row that stores vocabulary indices."""

    SCHEMA = (
        "block bigint, doc_ids array<bigint>, roles binary, lengths binary, vocabulary binary, "
        "tokens binary, role_docs array<bigint>, role_tokens array<bigint>"
    )

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids = row["doc_ids"]
        self.roles = unpack(row["roles"])
        self.lengths = unpack(row["lengths"]).astype(np.int64)
        self.firsts = lengths_to_offsets(self.lengths)[:-1]
        self.token_roles = np.repeat(self.roles, self.lengths)
        self._entries = unpack(row["tokens"]).astype(np.int64)
        self._tokens = unpack(row["vocabulary"])[self._entries]

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        if n == 1:
            return self._tokens
        return mix64(
            self._before(self.ngrams(n - 1), _START) * GOLDEN_RATIO_64 + self._tokens
        )

    def counts(self, totals: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's n-gram count in the full training set and the held-out split."""
        indices = (
            self._entries
            if n == 1
            else np.unique(self.ngrams(n), return_inverse=True)[1]
        )
        train_counts, held_out_counts = unpack_totals(totals.filter(pc.field("n") == n))
        return train_counts[indices].astype(float), held_out_counts[indices].astype(
            float
        )

    def estimates(
        self, counts: list[np.ndarray], stats: _CorpusStats
    ) -> tuple[list, np.ndarray]:
        """Return the per-order maximum-likelihood estimates and the bucket for each position.

        Every token except the end token has a successor, so a context's count equals that of the
        (n-1)-gram ending at the previous position.
        """
        context_counts = [np.full(len(self._tokens), float(stats.tokens))]
        context_counts += [self._before(freq, stats.documents) for freq in counts[:-1]]
        buckets = np.zeros(len(self._tokens), np.int64)
        for n, total in enumerate(context_counts, 1):
            buckets = np.where(
                total > 0, n * _BUCKETS_PER_ORDER + np.frexp(total)[1], buckets
            )
        return [
            freq / np.maximum(total, 1) for freq, total in zip(counts, context_counts)
        ], buckets

    def _before(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in pieces(batch["text"], BLOCK_BYTES):
            words = split_words(batch["text"][chunk].to_pylist())
            roles = batch["role"][chunk].to_numpy()
            lengths = np.diff(words.offsets) + 1
            tokens = np.insert(words.hashes, words.offsets[1:], _END)
            vocabulary, token_ids = np.unique(tokens, return_inverse=True)
            block = {
                "block": [next(block_ids)],
                "doc_ids": pa.array(
                    [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
                ),
                "roles": [pack(roles)],
                "lengths": [pack(lengths)],
                "vocabulary": [pack(vocabulary)],
                "tokens": [pack(token_ids)],
                "role_docs": [np.bincount(roles, minlength=3)],
                "role_tokens": [np.bincount(roles, lengths, 3).astype(np.int64)],
            }
            yield pa.record_batch(block)


def _count_ngrams(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in map(_TokenBlock, batch.to_pylist()):
            split_masks = [
                block.token_roles != _SCORED_ONLY,
                block.token_roles == _DELETED,
            ]
            yield build_tally_row(block.number, block.ngrams(n), split_masks)


def _count_held_out_events(
    row: pa.Table, totals: pa.Table, order: int, retained_stats: _CorpusStats
) -> pa.Table:
    """Count held-out tokens by ``cell``, a key packing the bucket and each quantised estimate."""
    block = _TokenBlock(row.to_pylist()[0])
    counts = [np.subtract(*block.counts(totals, n)) for n in range(1, order + 1)]
    estimates, buckets = block.estimates(counts, retained_stats)
    is_held_out = block.token_roles == _DELETED
    cells = buckets[is_held_out]
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            steps = np.rint(-_STEPS_PER_BIT * np.log2(estimate[is_held_out]))
        cells = cells << 8 | np.minimum(steps, _ZERO_STEP).astype(np.int64)
    return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "count"])


def _fit_bucket_weights(
    events: DataFrame, order: int, vocab_size: int
) -> dict[int, list[float]]:
    """Fit each bucket's weights on the executors. Buckets are independent and run in parallel."""

    def fit_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        bucket = table["bucket"][0].as_py()
        steps = table["cell"].to_numpy()[:, None] >> 8 * np.arange(order)[::-1] & 0xFF
        estimates = np.where(steps == _ZERO_STEP, 0, np.exp2(-steps / _STEPS_PER_BIT))
        estimates = np.insert(estimates, 0, 1 / (vocab_size + 1), axis=1)
        weights = fit_mixture(
            estimates, table["count"].to_numpy(), _uniform_weights(bucket, order)
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    cells = events.groupBy("cell").agg(F.sum("count").alias("count"))
    by_bucket = cells.withColumn("bucket", F.shiftright("cell", 8 * order)).groupBy(
        "bucket"
    )
    fitted_weights = by_bucket.applyInArrow(
        fit_bucket, "bucket bigint, weights array<double>"
    )
    return dict(settle(fitted_weights).collect())


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for the uniform distribution and each order with an observed context."""
    is_active = np.arange(order + 1) <= bucket // _BUCKETS_PER_ORDER
    return is_active / is_active.sum()


def _build_weight_table(weights: dict[int, list[float]], order: int) -> np.ndarray:
    """Build a table with one row of weights per bucket.

    A bucket with no held-out events falls back to the nearest fitted bucket of the same order, or
    to equal weights if there is none.
    """
    table = []
    for bucket in range((order + 1) * _BUCKETS_PER_ORDER):
        n = bucket // _BUCKETS_PER_ORDER
        same_order = [other for other in weights if other // _BUCKETS_PER_ORDER == n]
        nearest = min(
            same_order, key=lambda other: (abs(other - bucket), other), default=None
        )
        table.append(
            _uniform_weights(bucket, order) if nearest is None else weights[nearest]
        )
    return np.array(table)


def _score_block(
    row: pa.Table,
    totals: pa.Table,
    order: int,
    stats: _CorpusStats,
    weights: np.ndarray,
) -> pa.Table:
    block = _TokenBlock(row.to_pylist()[0])
    counts = [block.counts(totals, n)[0] for n in range(1, order + 1)]
    estimates, buckets = block.estimates(counts, stats)
    components = [1 / (stats.vocabulary + 1), *estimates]
    model_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, components)
    )
    add_one_probs = (counts[0] + 1) / (stats.tokens + stats.vocabulary + 1)
    return pa.table(
        {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "trained_on": block.roles != _SCORED_ONLY,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.firsts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), stats.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.firsts),
            "score": np.add.reduceat(np.log10(model_probs), block.firsts),
        }
    )
