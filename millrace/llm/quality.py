"""A document quality classifier using attention-based multiple-instance learning.

See Ilse, Tomczak and Welling, *Attention-based Deep Multiple Instance Learning* (ICML 2018). A
document is a bag of passages. Each passage is represented by language-independent features and
encoded by a dense layer. Gated attention, trained on document-level labels only, weights the
passages, and the weighted mean of their encodings is scored.
"""

import string
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from millrace.llm.batches import apply_text_udf
from millrace.llm.training import Adam, labelled_sample, sigmoid
from millrace.llm.words import split_words

PASSAGE_WORDS = 128

# Character classes whose frequencies are passage features; all other bytes form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".!?",
    ",;:",
    "'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_TABLE = bytes(
    next(
        (index for index, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
        len(_CHAR_CLASSES),
    )
    for code in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 14, 25)
_LENGTH_CLASS = np.searchsorted(
    _WORD_LENGTH_BINS, np.arange(_WORD_LENGTH_BINS[-1] + 1), "right"
)
N_FEATURES = 3 * _N_CHAR_CLASSES + len(_WORD_LENGTH_BINS) + 1 + 4

_HIDDEN, _ATTENTION = 24, 12
_MAX_STEPS = 1200
_MAX_EPOCHS = 300
_BATCH = 64
_RATE = 0.01


class Network(NamedTuple):
    """Trainable parameters of the encoder, the two gated attention branches and the two heads."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class QualityModel(NamedTuple):
    """A network and the statistics used to standardise its input features."""

    network: Network
    mean: np.ndarray
    spread: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 64 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id`` and ``label``: 1 for good, 0 for bad).

    The training sample is limited to ``max_documents`` untruncated texts and ``max_bytes``. Spark
    extracts the passage features, so no text is collected to the driver. If there are no labelled
    texts, the model scores every document 0.5.
    """
    sample = labelled_sample(
        docs, labels, max_documents, max_bytes, line_bytes=4 * N_FEATURES
    )
    with_features = sample.withColumns(
        apply_text_udf(_extract_packed_features, "features binary")
    )
    bags = with_features.select("draw", "label", "features").toArrow().sort_by("draw")
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not len(bags):
        return QualityModel(network, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    packed = bags["features"].to_pylist()
    targets = bags["label"].to_numpy()
    features = np.frombuffer(b"".join(packed), np.float32).reshape(-1, N_FEATURES)
    bag_sizes = np.array([len(blob) for blob in packed]) // (4 * N_FEATURES)
    model = QualityModel(network, features.mean(axis=0), features.std(axis=0) + 0.02)
    offsets = lengths_to_offsets(bag_sizes)
    optimiser = Adam(network)
    # Apply stronger weight decay to small training sets.
    weight_decay = 1e-4 + (8 / len(bags)) ** 2
    n_steps = min(_MAX_STEPS, _MAX_EPOCHS * -(-len(bags) // _BATCH))
    for step in range(n_steps):
        batch = rng.choice(len(bags), min(_BATCH, len(bags)), replace=False)
        inputs = (
            features[concat_ranges(offsets[batch], bag_sizes[batch])] - model.mean
        ) / model.spread
        grads = compute_gradients(network, inputs, bag_sizes[batch], targets[batch])
        regularised_grads = [
            grad + weight_decay * param for grad, param in zip(grads[:-1], network)
        ]
        optimiser.step(
            [*regularised_grads, grads.output_bias], _RATE * (1 - step / n_steps)
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is good, in one pass without a shuffle.

    Each line is split into passages of up to ``PASSAGE_WORDS`` words. ``focus_start``,
    ``focus_end`` (in code points) and ``focus_weight`` describe the passage with the highest
    attention weight, or the first such passage on a tie.

    A null, empty or wordless text is scored as a single empty passage. Long texts are not
    truncated. The score depends only on the text, so duplicate rows get the same score. Empty input
    gives empty output. Other columns are preserved, unless overwritten by an output column.
    """
    schema = "score double, focus_start bigint, focus_end bigint, focus_weight double"
    return docs.withColumns(apply_text_udf(partial(_score_batch, model), schema))


def init_network(rng: np.random.Generator) -> Network:
    """Initialise a network with random hidden layers, uniform attention and a score of 0.5."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    return Network(
        init_layer(N_FEATURES, _HIDDEN),
        np.zeros(_HIDDEN),
        init_layer(_HIDDEN, _ATTENTION),
        init_layer(_HIDDEN, _ATTENTION),
        np.zeros(_ATTENTION),
        np.zeros(_HIDDEN),
        np.zeros(1),
    )


class ForwardPass:
    """The activations of every layer for consecutive bags of ``bag_sizes`` passages."""

    def __init__(self, network: Network, inputs: np.ndarray, bag_sizes: np.ndarray):
        self.bag = lengths_to_segment_ids(bag_sizes)
        self.firsts = lengths_to_offsets(bag_sizes)[:-1]
        self.encoded = np.tanh(inputs @ network.encoder + network.encoder_bias)
        self.content = np.tanh(self.encoded @ network.content)
        self.gate = sigmoid(self.encoded @ network.gate)
        logits = (self.content * self.gate) @ network.attention
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, self.firsts)[self.bag])
        self.weights = exp_logits / np.add.reduceat(exp_logits, self.firsts)[self.bag]
        self.pooled = np.add.reduceat(self.weights[:, None] * self.encoded, self.firsts)
        self.scores = sigmoid(self.pooled @ network.output + network.output_bias)


def compute_gradients(
    network: Network, inputs: np.ndarray, bag_sizes: np.ndarray, targets: np.ndarray
) -> Network:
    """Compute the gradients of the mean cross-entropy loss over bags by backpropagation."""
    forward = ForwardPass(network, inputs, bag_sizes)
    errors = (forward.scores - targets) / len(bag_sizes)
    weighted_errors = errors[forward.bag] * forward.weights
    grad_logits = weighted_errors * (
        (forward.encoded - forward.pooled[forward.bag]) @ network.output
    )
    grad_product = np.outer(grad_logits, network.attention)
    grad_content = grad_product * forward.gate * (1 - forward.content**2)
    grad_gate = grad_product * forward.content * forward.gate * (1 - forward.gate)
    grad_encoded = np.outer(weighted_errors, network.output)
    grad_encoded += grad_content @ network.content.T + grad_gate @ network.gate.T
    grad_preactivation = grad_encoded * (1 - forward.encoded**2)
    return Network(
        inputs.T @ grad_preactivation,
        grad_preactivation.sum(axis=0),
        forward.encoded.T @ grad_content,
        forward.encoded.T @ grad_gate,
        grad_logits @ (forward.content * forward.gate),
        errors @ forward.pooled,
        errors.sum(keepdims=True),
    )


class _Passages:
    """The passages of a batch: counts per text (``sizes``), ``features`` and byte offsets."""

    def __init__(self, texts: list[bytes]):
        self.words = words = split_words(texts)
        line_offsets = words.runs_between(b"")
        passages_per_line = -(-np.diff(line_offsets) // PASSAGE_WORDS)
        first_words = np.repeat(
            line_offsets[:-1], passages_per_line
        ) + PASSAGE_WORDS * concat_ranges(0, passages_per_line)
        lengths = np.diff(first_words, append=len(words.starts))
        offsets = np.searchsorted(first_words, words.offsets)
        self.sizes = np.maximum(np.diff(offsets), 1)
        empty_texts = np.flatnonzero(np.diff(offsets) == 0)
        insert_at = offsets[empty_texts]
        empty_starts = words.text_starts[empty_texts]
        starts = words.starts[first_words]
        ends = words.ends[first_words + lengths - 1]
        self.features = np.insert(
            self._describe(lengths, starts, ends), insert_at, 0, axis=0
        )
        self.starts = np.insert(starts, insert_at, empty_starts)
        self.ends = np.insert(ends, insert_at, empty_starts)

    def _describe(
        self, lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        words = self.words
        n = len(lengths)
        passage_ids = lengths_to_segment_ids(lengths)
        char_classes = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)

        def word_fractions(classes: np.ndarray, n_classes: int) -> np.ndarray:
            counts = np.bincount(
                passage_ids * n_classes + classes, minlength=n * n_classes
            )
            return counts.reshape(n, n_classes) / lengths[:, None]

        def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
            keys = np.sort(passage_ids << 32 | (hashes >> 32).astype(np.int64))
            return (
                1
                - np.bincount(keys[find_run_offsets(keys)[:-1]] >> 32, minlength=n)
                / lengths
            )

        # Byte segments alternate between gaps and passages.
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(char_classes)
        )
        bins = (
            np.repeat(
                np.arange(len(segment_lengths)) * _N_CHAR_CLASSES, segment_lengths
            )
            + char_classes
        )
        byte_counts = np.bincount(
            bins, minlength=len(segment_lengths) * _N_CHAR_CLASSES
        )
        prev_hashes = np.roll(words.hashes, 1)
        prev_hashes[lengths_to_offsets(lengths)[:-1]] = 0
        length_classes = _LENGTH_CLASS.take(words.ends - words.starts, mode="clip")
        fractions = np.column_stack(
            [
                byte_counts.reshape(-1, _N_CHAR_CLASSES)[1::2]
                / (ends - starts)[:, None],
                word_fractions(char_classes[words.starts], _N_CHAR_CLASSES),
                word_fractions(char_classes[words.ends - 1], _N_CHAR_CLASSES),
                word_fractions(length_classes, len(_WORD_LENGTH_BINS) + 1),
                word_fractions(words.hashes == prev_hashes, 2)[:, 1],
                duplicate_fraction(words.hashes),
                duplicate_fraction(prev_hashes * GOLDEN_RATIO_64 + words.hashes),
            ]
        )
        return np.column_stack([np.sqrt(fractions), np.log1p(lengths)]).astype(
            np.float32
        )


def _extract_packed_features(texts: list[bytes]) -> list[list[bytes]]:
    passages = _Passages(texts)
    return [
        [
            bag.tobytes()
            for bag in np.split(passages.features, passages.sizes.cumsum()[:-1])
        ]
    ]


def _score_batch(model: QualityModel, texts: list[bytes]) -> tuple:
    passages = _Passages(texts)
    forward = ForwardPass(
        model.network, (passages.features - model.mean) / model.spread, passages.sizes
    )
    # Round off floating-point noise, which can vary with a text's position in a matrix product.
    weights = forward.weights.round(9)
    top_passages = np.lexsort((-weights, forward.bag))[forward.firsts]
    start, end = passages.words.code_points(
        np.stack([passages.starts, passages.ends])[:, top_passages]
    )
    return forward.scores.round(9), start, end, weights[top_passages]
