"""Near-duplicate detection using BagMinHash, LSH banding, Jaccard verification and clustering."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_offsets, concat_ranges, salted_hash
from millrace.llm.batches import apply_text_udf
from millrace.llm.frames import (
    join_back,
    row_key,
    settle,
    fetch_texts,
    unique_column_name,
)
from millrace.llm.jaccard import jaccard_components
from millrace.llm.linking import build_neighbourhoods, with_component
from millrace.llm.minhash import Banding, bag_signatures
from millrace.llm.words import shingle_bags
from millrace.operators.joins import lookup

BAND_ROWS = 5


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``class_id``, ``class_size`` and ``is_kept``.

    Each text is split on whitespace, ASCII-lowercased and represented as a multiset of
    ``shingle_words``-word shingles; a shorter text is a single shingle. Two texts match if their
    weighted Jaccard similarity (sum of minimum counts over sum of maximum counts) is at least
    ``threshold``. Clusters are the connected components of the matches, and ``class_id`` is the
    cluster's minimum id. Every match is verified exactly, and LSH finds a pair at the threshold
    with probability ``recall``. Identical texts, detected by a 64-bit hash, are clustered as one.

    ``is_kept`` is true for exactly one row per cluster: the lowest id (nulls first), with ties
    broken by text hash and only one of any duplicate rows selected. Null text is treated as empty,
    and texts without words match only if identical. Long texts are not truncated. Empty input
    gives empty output. Other columns are preserved, unless overwritten by an output column.
    """

    def build_columns(result: Column, duplicate_index: Column) -> dict[str, Column]:
        return {
            "class_id": result["first"]["doc_id"],
            "class_size": result["class_size"],
            "is_kept": (result["key"] == result["first"]) & (duplicate_index == 0),
        }

    members = _assign_components(docs, threshold, shingle_words, recall)
    clusters = members.groupBy("component").agg(
        F.min("key").alias("first"), F.count("*").alias("class_size")
    )
    return join_back(
        docs, lookup(members.distinct(), clusters, "component"), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` keeps, with their columns unchanged."""
    members = _assign_components(docs, threshold, shingle_words, recall)
    canonical_keys = members.groupBy("component").agg(F.min("key").alias("key"))
    duplicate_index_col = unique_column_name(docs, "_repeat_no")
    canonical_docs = join_back(
        docs, canonical_keys, lambda _, index: {duplicate_index_col: index}
    )
    return canonical_docs.filter(F.col(duplicate_index_col) == 0).drop(
        duplicate_index_col
    )


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int, recall: float
) -> DataFrame:
    """Return each row's ``key`` and ``component``, fetching shingles only for LSH candidates."""
    banding = Banding.tuned(threshold, recall, BAND_ROWS)
    bucket_cols = apply_text_udf(
        partial(_compute_lsh_buckets, banding, shingle_words), "buckets array<bigint>"
    )
    bucketed = settle(
        docs.select(row_key().alias("key"), bucket_cols["buckets"].alias("buckets"))
    )
    bucketed = bucketed.withColumn("node", F.col("key.text_hash"))
    neighbours = build_neighbourhoods(
        bucketed.select("node", F.explode("buckets").alias("bucket"))
    )
    node_keys = bucketed.groupBy("node").agg(F.min("key").alias("key"))
    candidates = fetch_texts(
        docs, node_keys.join(neighbours.select("node").distinct(), "node")
    )
    payload_cols = apply_text_udf(
        partial(_encode_shingle_occurrences, shingle_words),
        "payload binary, bytes bigint",
    )
    payloads = settle(
        candidates.withColumns(payload_cols).select("node", *payload_cols)
    )
    components = jaccard_components(neighbours, payloads, threshold)
    return with_component(bucketed.select("key", "node"), components).drop("node")


def _compute_lsh_buckets(
    banding: Banding, shingle_words: int, texts: list[bytes]
) -> list[pa.Array]:
    text_indices, terms, counts = shingle_bags(texts, shingle_words)
    signatures = bag_signatures(text_indices, terms, counts, len(texts), banding.size)
    return [
        banding.buckets(signatures, np.bincount(text_indices, minlength=len(texts)) > 0)
    ]


def _encode_shingle_occurrences(
    shingle_words: int, texts: list[bytes]
) -> tuple[list[bytes], np.ndarray]:
    """Hash each shingle with its occurrence index, reducing multiset Jaccard to set Jaccard."""
    text_indices, terms, counts = shingle_bags(texts, shingle_words)
    hashes = salted_hash(np.repeat(terms, counts), concat_ranges(0, counts))
    sizes = np.bincount(text_indices, counts, len(texts)).astype(np.int64)
    return [
        hashes[start:end].tobytes()
        for start, end in pairwise(lengths_to_offsets(sizes))
    ], 8 * sizes
