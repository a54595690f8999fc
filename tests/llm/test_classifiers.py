"""Tests for the quality and toxicity classifiers. The spam and toxic examples are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import quality
from millrace.llm.quality import fit_quality_model, score_quality
from millrace.llm.queries import (
    in_fold,
    quality_scores,
    read_corpus_table,
    toxicity_scores,
)
from millrace.llm.toxicity import fit_toxicity_model, score_toxicity
from millrace.llm.training import labelled_sample
from millrace.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import LABEL_SCHEMA, generate_text

SPAM_TEXT = "buy | now | $$$ | buy | now | $$$ | 1234"
TOXIC_TEXT = "Oh é, you Grumblewort"


def sentences(seed: int, n_sentences: int) -> list[str]:
    return [
        f"{generate_text((seed, i), 6 + (seed + i) % 9)}." for i in range(n_sentences)
    ]


def generate_noisy_text(seed: int, n_sentences: int, noise: str, separator: str) -> str:
    parts = sentences(seed, n_sentences)
    parts.insert(seed % (n_sentences + 1), noise)
    return separator.join(parts)


@pytest.fixture
def every_third(table):
    """Return a factory for 90 binary labels, where only every third document gets ``label``."""
    return lambda label: table(
        LABEL_SCHEMA, *[(n, 1 - label if n % 3 else label) for n in range(90)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in quality.init_network(rng)]
    network = quality.Network(*[rng.normal(0, 0.3, shape) for shape in shapes])
    inputs = rng.normal(size=(9, quality.N_FEATURES))
    sizes = np.array([1, 3, 5])
    targets = np.array([1.0, 0.0, 0.5])

    def compute_loss() -> float:
        scores = quality.ForwardPass(network, inputs, sizes).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for param, grad in zip(
        network, quality.compute_gradients(network, inputs, sizes, targets)
    ):
        delta = rng.normal(0, 1e-7, param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_attention_focuses_on_low_quality_passage(documents, every_third):
    texts = [
        generate_noisy_text(n, 8, SPAM_TEXT if n % 3 == 0 else "", "\n")
        for n in range(90)
    ]
    model = fit_quality_model(documents(*texts), every_third(0))
    test_df = documents(
        generate_noisy_text(100, 12, SPAM_TEXT, "\n"),
        generate_noisy_text(101, 12, "", "\n"),
    )
    spam, clean = score_quality(test_df, model).orderBy("doc_id").collect()
    assert spam.score < 0.3 and clean.score > 0.7
    assert (
        spam.text[spam.focus_start : spam.focus_end] == SPAM_TEXT
        and spam.focus_weight > 0.5
    )


def test_toxicity_depends_on_toxic_sentences_not_length(documents, every_third):
    texts = [
        generate_noisy_text(
            n, 8, f"{generate_text(n, 3)} grumblewort!" * (n % 3 == 0), " "
        )
        for n in range(90)
    ]
    model = fit_toxicity_model(documents(*texts), every_third(1))
    long_text = " ".join(sentences(100, 20_000))
    test_df = documents(
        f"{long_text} {TOXIC_TEXT}? Fine.", f"{TOXIC_TEXT}.\n{TOXIC_TEXT}", long_text
    )
    toxic_once, toxic_twice, clean = (
        score_toxicity(test_df, model).orderBy("doc_id").collect()
    )
    assert clean.score < 0.1 and clean.offending == []
    assert [
        toxic_once.text[span.start : span.end] for span in toxic_once.offending
    ] == [TOXIC_TEXT]
    p_clean = 1 - toxic_once.offending[0].score
    assert toxic_once.score > 0.7 and toxic_twice.score == pytest.approx(
        1 - (1 - model.leak) * p_clean**2
    )


@pytest.mark.parametrize(
    ("query", "kind", "least"),
    [(quality_scores, "quality", 0.85), (toxicity_scores, "toxic", 0.8)],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, samples, query, kind, least
):
    data_dir = str(samples / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = query(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    recall_df = scored_df.groupBy(kind).agg(
        F.avg((F.col("predicted") == F.col(kind)).cast("int"))
    )
    assert [recall > least for _, recall in recall_df.collect()] == [True, True]


@pytest.mark.parametrize(
    ("query", "fold"), [(quality_scores, (5, 0)), (toxicity_scores, (3, 1))]
)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, corpus_dir, output, query, fold
):
    held_out = in_fold(*fold).cast("int")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(held_out) for name in ("quality", "toxic")
    }
    labels_df = read_corpus_table(spark, corpus_dir, "labels").withColumns(
        flipped_labels
    )
    labels_df.write.parquet(table_path(output, "labels"))
    docs = read_corpus_table(spark, corpus_dir).select("doc_id", "text").repartition(5)
    docs.write.parquet(table_path(output, "documents"))
    assert_same_rows(query(spark, output), query(spark, corpus_dir))


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_model_returns_neutral_scores_without_labels(documents, table, fit, score):
    docs = documents("some words", None)
    model = fit(docs, table(LABEL_SCHEMA, (0, None), (None, 1), (7, 1)))
    assert [row.score for row in score(docs, model).collect()] == [0.5, 0.5]


def test_training_sample_respects_row_and_size_limits(documents, every_third):
    docs = documents(*[f"{n:010}" for n in range(90)])
    assert labelled_sample(docs, every_third(1), 20, 10**6).count() == 20
    assert labelled_sample(docs, every_third(1), 20, 75).count() == 7
    assert (
        labelled_sample(documents("a\nb", "c"), every_third(1), 20, 75, 80).count() == 1
    )
