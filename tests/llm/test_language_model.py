import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import tallies
from millrace.llm.language_model import fit_mixture, score_documents
from millrace.llm.queries import language_model_scores
from tests.llm.corpus import tokenize

END, START = " ", "\n"


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text from a mostly deterministic second-order Markov chain."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(n_words):
        word_ids.append((word_ids[-1] + 2 * word_ids[-2] + (rng.random() < 0.2)) % 13)
    return " ".join(f"W{word_id}" for word_id in word_ids[2:])


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [START, START, *tokenize(text), END]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def compute_reference_scores(
    texts: list[str], training_texts: list[str], weights: np.ndarray
) -> list[float]:
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    uniform = 1 / (sum(len(ngram) == 1 for ngram in counts) + 1)

    def compute_probability(ngrams: list[tuple]) -> float:
        usable_ngrams = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
        mixture_weights = weights[
            len(usable_ngrams), context_counts[usable_ngrams[-1][:-1]].bit_length()
        ]
        estimates = [
            uniform,
            *[counts[ngram] / context_counts[ngram[:-1]] for ngram in usable_ngrams],
        ]
        assert mixture_weights[: len(estimates)].sum() == pytest.approx(1)
        return mixture_weights[: len(estimates)] @ estimates

    return [
        sum(math.log10(compute_probability(ngrams)) for ngrams in extract_ngrams(text))
        for text in texts
    ]


@pytest.mark.parametrize("fan_out_bits", [8, 2])
def test_scores_match_reference_implementation(documents, monkeypatch, fan_out_bits):
    monkeypatch.setattr(tallies, "FAN_OUT_BITS", fan_out_bits)
    texts = [generate_markov_text(seed, seed % 60) for seed in range(150)] + [
        "unheard of W1 w2",
        None,
    ]
    scored = score_documents(documents(*texts), F.col("doc_id") < 120)
    scores = [row.score for row in scored.documents.orderBy("doc_id").collect()]
    assert scores == pytest.approx(
        compute_reference_scores(texts, texts[:120], scored.weights)
    )


def test_frequent_contexts_get_high_weight_and_word_order_affects_score(documents):
    fluent = generate_markov_text(999, 100)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 100))
    texts = [
        fluent,
        shuffled,
        *[generate_markov_text(seed, 100) for seed in range(200)],
    ]
    scored = score_documents(documents(*texts), F.col("doc_id") > 1)
    fluent_row, shuffled_row = scored.documents.orderBy("doc_id").take(2)
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        fluent_row.score > 0.5 * fluent_row.base_score
        and shuffled_row.score < shuffled_row.base_score
    )
    assert scored.weights[3, 7, 3] > 0.8


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array(
        [[0.25, 0.7, 0.0], [0.25, 0.3, 0.1], [0.25, 0.0, 0.9], [0.25, 0.0, 0.0]]
    )
    weights = np.array([0.2, 0.5, 0.3])
    fitted_weights = fit_mixture(
        components, 1e6 * components @ weights, np.full(3, 1 / 3)
    )
    assert fitted_weights == pytest.approx(weights, abs=1e-3)


def test_log_probabilities_are_zero_without_training_rows(documents):
    rows = score_documents(
        documents("a b", None), F.lit(None).cast("boolean")
    ).documents.collect()
    assert {
        (row.trained_on, row.n_known, row.base_score, row.score) for row in rows
    } == {(0,) * 4}


def test_unigram_baseline_matches_sql_and_model_outperforms_it(
    spark, corpus_dir, assert_matches_corpus_sql
):
    scores = language_model_scores(spark, corpus_dir)
    ids = range(1_000)
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids],
        }
    )
    assert_matches_corpus_sql(scores.drop("score"), "unigram_scores", folds=folds)
    baseline_score, model_score = (
        scores.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert baseline_score < model_score < 0
