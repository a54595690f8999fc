"""Text generators and reference implementations for operator tests. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, label int"


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text that shares no long word sequence with that of any other seed."""
    rng = random.Random(str(seed))
    return " ".join(
        f"w{rng.randrange(5_000)}{rng.choice('aeé')}" for _ in range(n_words)
    )


def edited(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def count_shingles(text: str | None, shingle_size: int = 5) -> Counter:
    words = tokenize(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return Counter(tuple(words[start : start + shingle_size]) for start in starts)


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the weighted Jaccard similarity of two multisets."""
    intersection = (left & right).total()
    return intersection / max(left.total() + right.total() - intersection, 1)


def cluster_near_duplicates(
    items: Sequence, is_similar: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        low, high = sorted((labels[i], labels[j]))
        if low != high and is_similar(items[i], items[j]):
            labels = [low if label == high else label for label in labels]
    return labels
