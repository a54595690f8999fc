import re
from collections import Counter

from millrace.llm.queries import read_corpus_table, repeated_passages
from millrace.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    edited,
    cluster_near_duplicates,
    weighted_jaccard,
    generate_text,
    count_shingles,
    tokenize,
)


def find_words_to_remove(texts: list[str], min_words: int = 50) -> list[set[int]]:
    """Return each text's duplicate word positions by brute-force n-gram and paragraph matching."""
    removed = [set() for _ in texts]
    first_seen = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words, start = tokenize(text), 0
        for offset in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(tuple(words[offset : offset + min_words]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(offset, offset + min_words))
        for line in text.split("\n"):
            positions = range(start, start := start + len(tokenize(line)))
            if len(positions) >= min_words:
                paragraphs.append(
                    (doc_id, positions, Counter(set(count_shingles(line))))
                )
    cluster_ids = cluster_near_duplicates(
        paragraphs, lambda a, b: weighted_jaccard(a[2], b[2]) >= 0.8
    )
    for (doc_id, positions, _), cluster_id in zip(paragraphs, cluster_ids):
        if paragraphs[cluster_id][0] < doc_id:
            removed[doc_id].update(positions)
    return removed


def assert_removes_only_duplicates(result, texts: list[str]) -> None:
    rows = result.orderBy("doc_id").collect()
    for row, text, removed in zip(
        rows, texts, find_words_to_remove(texts), strict=True
    ):
        words = tokenize(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert tokenize(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text


def test_substring_dedup_matches_brute_force_on_sample(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = [
        row.text
        for row in read_corpus_table(spark, data_dir).orderBy("doc_id").collect()
    ]
    assert_removes_only_duplicates(repeated_passages(spark, data_dir), texts)


def test_removes_near_and_exact_duplicates_but_keeps_short_or_same_document_repeats(
    documents,
):
    paragraph = generate_text("paragraph", 90)
    passage = generate_text("passage", 50)
    variant = re.sub(r"^((?:\S+ ){45})\S+", r"\1changed", paragraph)
    texts = [
        f"{paragraph}\n{generate_text(0, 30)} {passage} {generate_text(1, 200)}\n{paragraph}",
        f"😀 first line\n{variant}\nlast line",
        f"{generate_text(2, 150)} {passage.replace('w', 'W')} {generate_text(3, 77)}",
        passage.replace("a ", "a\n"),
        f"{generate_text(4, 9)} {passage.partition(' ')[2]}",
        edited(paragraph, 5, 12),
    ]
    result = remove_repeated_passages(documents(*texts))
    assert_removes_only_duplicates(result, texts)
    rows = result.orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [0, 90, 50, 50, 0, 0]
    assert [row.earlier_ids for row in rows] == [[], [0], [0], [0], [], []]
    assert rows[1].text == "😀 first line\n\nlast line"
