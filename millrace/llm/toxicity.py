"""Toxicity classification using multiple-instance learning with a noisy-OR model.

A document is a bag of sentences and is toxic if any sentence is. A sentence's probability is a
logistic function of its terms: words and word prefixes, which generalise to forms unseen in
training. Labels are per document, so training maximises the likelihood of
``1 - (1 - leak) * product(1 - p)``, where the leak accounts for labels that no sentence explains.
The same probabilities identify the offending sentences.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
    to_struct_list_array,
)
from millrace.llm.batches import apply_text_udf, pieces
from millrace.llm.training import Adam, labelled_sample, sigmoid
from millrace.llm.words import WHITESPACE_AND_PUNCTUATION, Words, split_words

SENTENCE_TERMINATORS = b".!?"
STEM_BYTES = (4, 5, 6, 7)

_STEPS, _RATE, _DROPOUT = 300, 0.3, 0.25
# Log-likelihood ratio a term must exceed to be selected as a cue (a model feature).
_MIN_EVIDENCE = 3.0
# Logit of a sentence with no cues, low enough that length alone cannot make a clean text toxic.
_BIAS = -7.0
_FILTER_BITS = 18


class ToxicityModel(NamedTuple):
    """Sorted hashes of the selected terms, their weights, and the noisy-OR leak probability."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_bytes: int = 128 << 20,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id`` and ``label``: 1 for toxic, 0 for clean).

    The sample is limited to ``max_documents`` untruncated texts and ``max_bytes``. Spark selects up
    to ``max_cues`` terms most strongly associated with toxic documents, and only their occurrences
    are collected to the driver. With no labelled text, the model scores everything 0.5.
    """
    sample = labelled_sample(docs, labels, max_documents, max_bytes)
    n_docs, n_toxic = sample.agg(
        F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))
    ).first()
    base_rate = (n_toxic + 0.5) / (n_docs + 1)
    cues, toxic_rates = _select_cues(sample, base_rate, max_cues)
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0), base_rate)
    occurrence_columns = apply_text_udf(
        partial(_find_cue_occurrences, cues),
        "places array<struct<sentence: int, cue: int>>",
    )
    bags = (
        sample.withColumns(occurrence_columns)
        .select("draw", "label", "places")
        .toArrow()
        .sort_by("draw")
    )
    occurrences = bags["places"].combine_chunks()
    sentence_ids, cue_ids = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    bag_ids = lengths_to_segment_ids(occurrences.value_lengths().to_numpy())
    sentence_offsets = find_run_offsets(bag_ids << 32 | sentence_ids)
    weights, leak = _fit_noisy_or(
        cue_ids,
        lengths_to_segment_ids(np.diff(sentence_offsets)),
        bag_ids[sentence_offsets[:-1]],
        bags["label"].to_numpy(),
        toxic_rates,
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, in one pass without a shuffle.

    Sentences end at line breaks and ``SENTENCE_TERMINATORS``. Words are split on ASCII whitespace
    and punctuation, with A to Z lower-cased. ``offending`` lists the sentences with a probability
    of at least ``min_sentence``: their ``start`` and ``end`` in code points, and their ``score``.

    A null, empty or wordless text scores the model's leak probability. Long texts are not
    truncated. The score depends only on the text, so duplicate rows get the same score. Empty input
    gives empty output. Existing columns are preserved unless an output column has the same name.
    """
    schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    return docs.withColumns(
        apply_text_udf(partial(_score_batch, model, min_sentence), schema)
    )


def _select_cues(
    sample: DataFrame, base_rate: float, max_cues: int
) -> tuple[np.ndarray, ...]:
    """Return the terms most significantly above the base toxicity rate, and their rates."""
    counts = sample.mapInArrow(_count_terms, "term bigint, docs bigint, toxic double")
    totals = counts.groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )
    n_docs, n_toxic = F.col("docs"), F.col("toxic")
    toxic_rate = (n_toxic + base_rate) / (n_docs + 1)
    toxic_lift = toxic_rate / base_rate
    clean_lift = (1 - toxic_rate) / (1 - base_rate)
    log_likelihood_ratio = n_toxic * F.log(toxic_lift) + (n_docs - n_toxic) * F.log(
        clean_lift
    )
    has_high_odds_ratio = toxic_lift > 2 * clean_lift
    candidates = totals.filter(
        has_high_odds_ratio & (log_likelihood_ratio > _MIN_EVIDENCE)
    )
    top_terms = candidates.orderBy(
        F.round(log_likelihood_ratio, 6).desc(), "term"
    ).limit(max_cues)
    terms, toxic_rates = (
        column.to_numpy()
        for column in top_terms.select("term", toxic_rate).toArrow().columns
    )
    order = np.argsort(terms.view(np.uint64))
    return terms.view(np.uint64)[order], toxic_rates[order]


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and hash of each term (a word or word prefix)."""
    full_words = np.arange(len(words.hashes)), words.hashes
    word_indices, terms = zip(full_words, *map(words.stems, STEM_BYTES))
    return np.concatenate(word_indices), np.concatenate(terms)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"], 1 << 22):
            words = split_words(
                batch["text"][chunk].to_pylist(), WHITESPACE_AND_PUNCTUATION
            )
            word_indices, hashes = _extract_terms(words)
            unique_hashes, term_ids = np.unique(hashes, return_inverse=True)
            pairs = np.sort(
                term_ids << 32
                | lengths_to_segment_ids(np.diff(words.offsets))[word_indices]
            )
            term_ids, text_ids = np.divmod(pairs[find_run_offsets(pairs)[:-1]], 1 << 32)
            toxic_counts = np.bincount(
                term_ids, batch["label"][chunk].to_numpy()[text_ids]
            ).astype(float)
            columns = [
                unique_hashes.view(np.int64),
                np.bincount(term_ids),
                toxic_counts,
            ]
            yield pa.record_batch(columns, ["term", "docs", "toxic"])


def _fit_noisy_or(
    cue_ids: np.ndarray,
    sentence_ids: np.ndarray,
    bag_ids: np.ndarray,
    labels: np.ndarray,
    toxic_rates: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit sparse non-negative weights and the leak probability.

    ``sentence_ids`` maps cue occurrences to sentences, and ``bag_ids`` maps sentences to bags.
    A bag's hazard is ``-log(P(clean))``, so hazards are additive. The L1 penalty is higher for cues
    that occur more often in clean documents, so when two cues explain the same sentences, the more
    predictive one gets the weight.
    """
    n_cues = len(toxic_rates)
    penalties = 4 * (1 - toxic_rates) ** 2 + 0.01
    weights = np.full(n_cues, -_BIAS / 2)
    leak_logit = np.array([-3.0])
    optimiser = Adam([weights, leak_logit])
    rng = np.random.default_rng(0)
    for step in range(_STEPS):
        # Apply dropout so that even cues that rarely occur alone learn a weight.
        keep_mask = rng.random(len(cue_ids)) >= _DROPOUT
        logits = _BIAS + np.bincount(sentence_ids, weights[cue_ids] * keep_mask)
        hazards = np.bincount(
            bag_ids, _compute_hazards(logits), len(labels)
        ) + np.logaddexp(0, leak_logit)
        hazard_grad = 1 + labels / np.expm1(-hazards)
        weight_grad = np.bincount(
            cue_ids,
            (hazard_grad[bag_ids] * sigmoid(logits))[sentence_ids] * keep_mask,
            n_cues,
        )
        leak_grad = (hazard_grad.sum() + 1) * sigmoid(leak_logit) - 0.5
        optimiser.step(
            [weight_grad + penalties, leak_grad], _RATE * (1 - step / _STEPS)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(sigmoid(leak_logit)[0])


def _compute_hazards(logits: np.ndarray) -> np.ndarray:
    """Compute hazards relative to a sentence with no cues, so length alone never raises a score."""
    return np.logaddexp(0, logits) - np.logaddexp(0, _BIAS)


class _Sentences:
    """Sentence boundaries and distinct (``sentence``, ``cue``) index pairs for a batch of texts."""

    def __init__(self, texts: list[bytes], cues: np.ndarray):
        self.words = words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
        self.edges = words.runs_between(SENTENCE_TERMINATORS)
        self.offsets = np.searchsorted(self.edges, words.offsets)
        # Prefilter on the cues' leading hash bits so most terms skip the binary search.
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[cues >> 64 - _FILTER_BITS] = True
        word_indices, terms = _extract_terms(words)
        candidates = np.flatnonzero(prefix_filter[terms >> 64 - _FILTER_BITS])
        cue_ids = np.searchsorted(cues, terms[candidates], "right") - 1
        sentence_ids = (
            np.searchsorted(self.edges, word_indices[candidates], "right") - 1
        )
        pairs = np.unique(
            (sentence_ids << 32 | cue_ids)[cues[cue_ids] == terms[candidates]]
        )
        self.sentence, self.cue = np.divmod(pairs, 1 << 32)


def _find_cue_occurrences(cues: np.ndarray, texts: list[bytes]) -> list[pa.Array]:
    sentences = _Sentences(texts, cues)
    offsets = np.searchsorted(sentences.sentence, sentences.offsets)
    return [
        to_struct_list_array(offsets, sentence=sentences.sentence, cue=sentences.cue)
    ]


def _score_batch(
    model: ToxicityModel, min_sentence: float, texts: list[bytes]
) -> tuple:
    sentences = _Sentences(texts, model.cues)
    words = sentences.words
    text_ids = lengths_to_segment_ids(np.diff(sentences.offsets))
    hazards = _compute_hazards(
        _BIAS
        + np.bincount(sentences.sentence, model.weights[sentences.cue], len(text_ids))
    )
    scores = 1 - (1 - model.leak) * np.exp(-np.bincount(text_ids, hazards, len(texts)))
    sentence_scores = -np.expm1(-hazards)
    offending_ids = np.flatnonzero(sentence_scores >= min_sentence)
    return scores, to_struct_list_array(
        lengths_to_offsets(np.bincount(text_ids[offending_ids], minlength=len(texts))),
        start=words.code_points(words.starts[sentences.edges[offending_ids]]),
        end=words.code_points(words.ends[sentences.edges[offending_ids + 1] - 1]),
        score=sentence_scores[offending_ids],
    )
