import random

import numpy as np
import pytest

from millrace.llm import linking
from millrace.llm.arrays import mix64
from millrace.llm.minhash import Banding, bag_signatures, set_signatures
from millrace.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from millrace.llm.queries import near_duplicates, read_corpus_table
from millrace.session import session_defaults
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.corpus import (
    edited,
    cluster_near_duplicates,
    weighted_jaccard,
    generate_text,
    count_shingles,
)


def compute_expected_clusters(texts: list[str]) -> list[tuple]:
    cluster_ids = cluster_near_duplicates(
        [count_shingles(text) for text in texts],
        lambda a, b: weighted_jaccard(a, b) >= 0.8,
    )
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def compute_signatures(bags: list[list[int]], size: int) -> np.ndarray:
    """Compute weighted MinHash signatures, where each bag lists the weights of terms 1, 2, etc."""
    weights = np.array(bags)
    bag_idx, term_idx = np.nonzero(weights)
    return bag_signatures(
        bag_idx,
        mix64(term_idx.astype(np.uint64) + 1),
        weights[bag_idx, term_idx],
        len(bags),
        size,
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [10]),
        ([5], [7]),
        ([3, 20, 0], [30, 7, 1]),
        ([1] * 400 + [0] * 100, [0] * 100 + [1] * 400),
        ([1_000_000, 1], [600_000, 200_000]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    signature_a, signature_b = compute_signatures([one, other], 20_000)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.012)


def test_signature_is_independent_of_batch():
    batch_signatures = compute_signatures([[1, 9, 300], [0, 0, 0], [2, 0, 5]], 64)
    assert (batch_signatures[2] == compute_signatures([[2, 0, 5]], 64)[0]).all()


def test_tuned_banding_has_high_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.99, 4)
    n_pairs = 3_000
    starts = np.repeat(np.arange(n_pairs) * 100, 2) + np.tile([0, 5], n_pairs)
    terms = mix64((starts[:, None] + np.arange(1, 46)).ravel().astype(np.uint64))
    signatures = set_signatures(terms, np.full(2 * n_pairs, 45), banding.size)
    buckets = np.array(
        banding.buckets(signatures, np.ones(2 * n_pairs, bool)).to_pylist()
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).mean() > 0.98


def test_sample_clusters_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = [
        row.text
        for row in read_corpus_table(spark, data_dir).orderBy("doc_id").collect()
    ]
    assert_same_rows(near_duplicates(spark, data_dir), compute_expected_clusters(texts))


def test_splitting_large_sparse_group_into_blocks_preserves_clusters(
    documents, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_NODES", 4)
    rng = random.Random(3)
    texts = [generate_text("base", 120)]
    for step in range(90):
        texts.append(edited(rng.choice(texts[: step // 3 + 1]), step, rng.randrange(5)))
    expected = compute_expected_clusters(texts)
    assert 5 < len({row[1] for row in expected}) < 60
    assert_same_rows(near_duplicate_classes(documents(*texts)).drop("text"), expected)


def test_shared_template_does_not_trigger_all_pairs_comparison(documents, monkeypatch):
    tile_counts, original_links = [], linking._links

    def links_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(linking, "BLOCK_NODES", 4)
    monkeypatch.setattr(linking, "_links", links_spy)
    texts = [
        f"{generate_text('template', 100)} {generate_text(seed, 14 + seed % 30)}"
        for seed in range(200)
    ]
    texts.append(f"{texts[7]} and more")
    clusters = near_duplicate_classes(documents(*texts))
    assert_same_rows(clusters.drop("text"), compute_expected_clusters(texts))
    within_blocks, across_blocks = tile_counts
    assert within_blocks > len(texts) and across_blocks == 0


def test_similarity_counts_repeated_shingles_and_threshold_is_inclusive(documents):
    phrase = generate_text("refrain", 10) + " "
    words = generate_text("edge", 14).split()
    texts = [
        phrase * 10,
        phrase * 20,
        phrase * 21,
        *[" ".join(words[:n]) for n in (14, 12, 10)],
    ]
    deduplicated = drop_near_duplicates(documents(*texts))
    assert_same_rows(deduplicated, [(doc_id, texts[doc_id]) for doc_id in (0, 1, 3, 5)])


def test_texts_are_filtered_in_a_single_shuffle(spark, samples):
    docs = read_corpus_table(spark, str(samples / "sf0.001"))
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = get_final_plan(drop_near_duplicates(docs)).split("\n\n")[1:]
    assert sum(") Exchange" in node and "text#" in node for node in nodes) == 1
