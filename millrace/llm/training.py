"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import settle, text_bytes


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    line_bytes: int = 0,
) -> DataFrame:
    """Sample untruncated texts with their ``label`` and a ``draw`` sort key, within both limits.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null are ignored. Sampling uses a
    hash of the document id, so it is deterministic. Texts are deduplicated and their labels
    averaged. For models with per-line state, each line break adds ``line_bytes`` to a text's size.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    ordered_labels = valid_labels.withColumn("draw", F.xxhash64("doc_id")).orderBy(
        "draw", "label"
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    labelled_texts = texts.join(
        F.broadcast(ordered_labels.limit(max_documents)), "doc_id"
    )
    deduplicated = labelled_texts.groupBy("text").agg(F.avg("label").alias("label"))
    line_breaks = F.regexp_count(F.col("text").cast("string"), F.lit("\n")).cast(
        "bigint"
    )
    size = F.length("text") + line_bytes * line_breaks
    sample = settle(
        deduplicated.withColumns({"draw": F.xxhash64("text"), "size": size})
    )
    sample = sample.filter(F.col("size") <= max_bytes)
    sizes = sample.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    n_selected = np.searchsorted(sizes["size"].to_numpy().cumsum(), max_bytes, "right")
    within_budget = (
        F.col("draw") <= sizes["draw"][n_selected - 1].as_py()
        if n_selected
        else F.lit(False)
    )
    return sample.filter(within_budget).drop("size")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Take one descent step, changing each parameter by at most about ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
