"""SimHash fingerprinting and search for all fingerprints within a Hamming radius.

See Charikar, *Similarity Estimation Techniques from Rounding Algorithms* (STOC 2002), and Manku,
Jain and Das Sarma, *Detecting Near-Duplicates for Web Crawling* (WWW 2007).
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import apply_text_udf
from millrace.llm.frames import settle, unique_column_name
from millrace.llm.linking import (
    build_neighbourhoods,
    verified_components,
    with_component,
)
from millrace.llm.words import shingle_bags
from millrace.operators.joins import lookup

BITS = 64


def with_fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of the whole text, without a shuffle.

    Each text is split on whitespace, ASCII-lowercased and converted to ``shingle_words``-word
    shingles; a shorter text is a single shingle. For each bit, a shingle adds or subtracts its
    weight according to that bit of its hash. The weight is ``1 + floor(log2(frequency))``, so that
    frequently repeated shingles do not dominate.

    A sum of zero gives a 0 bit, so null, empty and wordless texts have fingerprint 0. Identical
    texts and duplicate rows get the same fingerprint. Empty input gives empty output. Other columns
    are preserved, but an existing ``fingerprint`` column is overwritten.
    """
    return docs.withColumns(
        apply_text_udf(partial(_compute_simhash, shingle_words), "fingerprint bigint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def hamming_classes(df: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Add ``class_id`` and ``class_size`` to rows with a ``doc_id`` and a ``fingerprint``.

    Fingerprints match if they differ in at most ``radius`` bits. Clusters are the connected
    components of the matches, and ``class_id`` is the cluster's minimum non-null id. There are no
    false negatives: a matching pair differs in at most ``radius`` of the ``blocks`` bit blocks, and
    there is a hash table for every combination of ``blocks - radius`` blocks. More blocks give more
    tables with longer keys. ``df`` is read twice, so materialise the fingerprints first.

    Each distinct fingerprint is searched once, but duplicate rows all count towards the cluster
    size. A null fingerprint has no cluster. Empty input gives empty output. Other columns are
    preserved, unless overwritten by an output column.
    """
    masks = F.array(
        *[F.lit(mask).cast("bigint") for mask in table_masks(radius, blocks)]
    )
    non_null = df.select("doc_id", F.col("fingerprint").alias("node")).dropna(
        subset="node"
    )
    nodes = settle(
        non_null.groupBy("node").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n")
        )
    )
    entries = nodes.select("node", F.explode(masks).alias("mask"))
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    neighbours = build_neighbourhoods(entries.select("node", bucket.alias("bucket")))
    payloads = nodes.select(
        "node", F.col("node").alias("payload"), F.lit(8).alias("bytes")
    )
    components = verified_components(
        neighbours, payloads, partial(_within_hamming_radius, radius)
    )
    members = with_component(nodes, components)
    cluster_col = unique_column_name(df, "_class")
    summary = F.struct(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    clusters = lookup(
        members,
        members.groupBy("component").agg(summary.alias(cluster_col)),
        "component",
    )
    clusters = clusters.select(
        F.col(cluster_col).withField("node", F.col("node")).alias(cluster_col)
    )
    joined = df.join(
        clusters, F.col("fingerprint") == F.col(cluster_col)["node"], "left"
    )
    columns = {name: F.col(cluster_col)[name] for name in ("class_id", "class_size")}
    return joined.withColumns(columns).drop(cluster_col)


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask of each hash table's key (its permuted prefix) as a signed integer."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            "There must be more blocks than the radius, and at most one per bit."
        )
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    """Compute fingerprints by summing weights per hash byte value, then expanding to bit sums."""
    text_indices, terms, frequencies = shingle_bags(texts, shingle_words)
    weights = np.frexp(frequencies)[1].astype(float)
    signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    bit_sums = [
        np.bincount(text_indices * 256 + byte, weights, len(texts) * 256).reshape(
            -1, 256
        )
        @ signs
        for byte in terms.view(np.uint8).reshape(-1, 8).T
    ]
    return [np.packbits(np.hstack(bit_sums) > 0, axis=1).view(np.int64).ravel()]


def _within_hamming_radius(radius: int, fingerprints: list[int]) -> np.ndarray:
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= radius
