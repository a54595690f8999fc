import random

import numpy as np
import pytest

from millrace.llm import linking
from millrace.llm.simhash import hamming_classes, table_masks, with_fingerprints
from millrace.llm.words import shingle_bags
from tests.comparing import assert_same_rows
from tests.llm.corpus import edited, cluster_near_duplicates, generate_text


def fingerprints(docs) -> list[int]:
    return [
        row.fingerprint for row in with_fingerprints(docs).orderBy("doc_id").collect()
    ]


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_each_bit_is_weighted_majority_of_term_hash_bits(documents):
    texts = [generate_text(1, 200), generate_text(2, 7) * 9, "two words", ""]
    for text, fingerprint in zip(texts, fingerprints(documents(*texts))):
        _, terms, counts = (
            array.tolist() for array in shingle_bags([text.encode()], 5)
        )
        for bit in range(64):
            signs = [1 if term >> bit & 1 else -1 for term in terms]
            weighted_sum = sum(
                sign * count.bit_length() for sign, count in zip(signs, counts)
            )
            assert fingerprint >> bit & 1 == (weighted_sum > 0)


def test_hamming_distance_increases_with_text_difference(documents):
    text = generate_text("base", 2_000)
    variants = [
        text.replace("w", "W"),
        edited(text, 1, 1),
        edited(text, 2, 100),
        generate_text(3, 2_000),
    ]
    base_fingerprint, *variant_fingerprints = fingerprints(documents(text, *variants))
    case_only, minor_edit, major_edit, unrelated = (
        distance(base_fingerprint, fingerprint) for fingerprint in variant_fingerprints
    )
    assert case_only == 0 and minor_edit <= 3 < major_edit < unrelated


@pytest.mark.parametrize(("radius", "blocks", "block_nodes"), [(3, 6, 3), (2, 3, 96)])
def test_clusters_all_pairs_within_hamming_radius(
    table, monkeypatch, radius, blocks, block_nodes
):
    monkeypatch.setattr(linking, "BLOCK_NODES", block_nodes)
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(3)]
    for step in range(250):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        values.append(rng.choice(values[: step // 4 + 3]) ^ flip_mask)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    cluster_ids = cluster_near_duplicates(values, lambda a, b: distance(a, b) <= radius)
    df = table("doc_id bigint, fingerprint bigint", *enumerate(signed), (-1, None))
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ] + [(-1, None, None)]
    assert_same_rows(hamming_classes(df, radius, blocks).drop("fingerprint"), expected)


def test_rejects_too_few_blocks():
    with pytest.raises(ValueError, match="blocks"):
        table_masks(radius=3, blocks=3)
