import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from millrace.llm.mixing import (
    golden_ratio_step,
    mixed_blocks,
    mixed_documents,
    plan_mix,
    weights_by_name,
)
from millrace.llm.queries import source_mix, training_mix
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.corpus import generate_text, tokenize

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
DOCUMENTS_PER_SOURCE = {"B": 2, "a": 30, "b": 60, "é": 25, "😀": 1, None: 40}


@pytest.fixture
def docs(table):
    sources = [source for source, n in DOCUMENTS_PER_SOURCE.items() for _ in range(n)]
    return table(
        SOURCE_DOCUMENT_SCHEMA,
        *[(n, generate_text(n, n % 50), source) for n, source in enumerate(sources)],
    )


def compute_capped_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Allocate ``total`` by weight, cap sources at twice their size and redistribute the excess."""
    shares = {
        source: total * weights[source] / sum(weights.values()) for source in weights
    }
    capped = {
        source: 2.0 * sizes[source]
        for source in shares
        if shares[source] > 2 * sizes[source]
    }
    if not capped:
        return shares
    uncapped_weights = {
        source: weights[source] for source in weights if source not in capped
    }
    return capped | compute_capped_targets(
        sizes, uncapped_weights, total - sum(capped.values())
    )


def test_each_source_meets_its_redistributed_target(docs):
    rows = training_mix(docs).shares.collect()
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.key.source] += row.size
        sampled_words[row.key.source] += row.taken
    weights = dict(zip(DOCUMENTS_PER_SOURCE, cycle([5, 2, 1])))
    targets = compute_capped_targets(sizes, weights, 1.5 * sizes.total())
    assert len(rows) == docs.count()
    for row in rows:
        assert row.size == row.key.doc_id % 50 and row.taken <= 2 * row.size
        assert row.source_size == sizes[row.key.source]
        assert row.target == pytest.approx(targets[row.key.source])
        assert abs(sampled_words[row.key.source] - row.target) <= 0.5


def test_blocks_have_equal_size_and_every_prefix_matches_weights(docs):
    weights = {"a": 0.5, "b": 0.3, "é": 0.2}
    mix = plan_mix(
        docs, weights_by_name(weights), total_share=0.4, max_epochs=3, block_words=4
    )
    segments_by_slot = defaultdict(list)
    for segment in mix.pieces.orderBy("slot", "place").collect():
        assert segment.place == sum(
            previous.words for previous in segments_by_slot[segment.slot]
        )
        segments_by_slot[segment.slot].append(segment)
    assert list(segments_by_slot) == list(range(len(segments_by_slot)))
    assert sum(
        sum(segment.words for segment in segments) != 4
        for segments in segments_by_slot.values()
    ) <= len(weights)
    block_counts = Counter()
    for slot, segments in segments_by_slot.items():
        (source,) = {segment.key.source for segment in segments}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weights[name] * (slot + 1)) < 3 for name in weights
        )
    word_positions = [
        (segment.key, segment.epoch, segment.first_word + offset)
        for segments in segments_by_slot.values()
        for segment in segments
        for offset in range(segment.words)
    ]
    assert len(set(word_positions)) == len(word_positions)


def test_documents_are_repeated_once_per_sampled_epoch(table):
    docs = table(
        SOURCE_DOCUMENT_SCHEMA,
        *[(1, "a b", "small")] * 2,
        (2, "c " * 9, "unwanted"),
        (3, "", "small"),
    )
    mix = plan_mix(docs, weights_by_name({"small": 1}), total_share=5, max_epochs=2)
    assert_same_rows(mixed_documents(docs, mix), [(1, "a b", "small")] * 4)


def test_blocks_contain_every_text_once_per_epoch(table):
    texts = {
        None: "no id",
        1: None,
        2: " \n",
        3: f"{generate_text(3, 41)}\n\n😀\tend ",
        4: generate_text(4, 8),
    }
    rows = [
        (doc_id, text, "a" if doc_id == 4 else None) for doc_id, text in texts.items()
    ]
    docs = table(SOURCE_DOCUMENT_SCHEMA, *rows, *[(5, "twin", "a")] * 2)
    mix = plan_mix(
        docs, weights_by_name({"a": 1}, 1), total_share=2, max_epochs=2, block_words=4
    )
    blocks = mixed_blocks(docs, mix).orderBy("slot").collect()
    reconstructed = defaultdict(str)
    assert [block.slot for block in blocks] == list(range(28))
    assert Counter((block.source, block.n_words) for block in blocks) == {
        ("a", 4): 5,
        (None, 4): 22,
        (None, 2): 1,
    }
    for block in blocks:
        assert block.n_words == sum(
            len(tokenize(passage.text)) for passage in block.passages
        )
    passages = [passage for block in blocks for passage in block.passages]
    for passage in sorted(passages, key=lambda p: p.first_word):
        reconstructed[passage.doc_id, passage.epoch] += passage.text
    expected = {doc_id: text for doc_id, text in texts.items() if tokenize(text)} | {
        5: "twin" * 2
    }
    assert reconstructed == {
        (doc_id, epoch): expected[doc_id] for doc_id in expected for epoch in (0, 1)
    }


def test_empty_mix_has_no_blocks(table):
    docs = table(SOURCE_DOCUMENT_SCHEMA)
    assert mixed_blocks(docs, training_mix(docs)).collect() == []


def test_mix_is_independent_of_partitioning(docs):
    assert_same_rows(
        training_mix(docs).shares, training_mix(docs.repartition(7)).shares
    )


def test_mixes_corpus_without_python_udfs_or_cross_joins(spark, corpus_dir):
    plan = get_final_plan(source_mix(spark, corpus_dir))
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize("slots", [1, 2, 30, 89, 30_030, 10**12])
def test_golden_ratio_step_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_step(slots), slots) == 1
