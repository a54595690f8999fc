"""Cross-document deduplication of paragraphs and passages using MinHash LSH.

Paragraphs are bucketed by their MinHash bands. Candidates are verified by exact Jaccard similarity
and clustered into connected components, and each component is kept only in its earliest document.

Paragraph matching misses passages quoted inside otherwise different paragraphs, and passages made
of short lines. To catch these, every sliding window of the minimum paragraph length is also
bucketed, using a single band of one MinHash value (its minimizer). Adjacent windows usually share
a minimizer, which keeps this cheap, and candidate windows are verified by equality.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_struct_list_array,
)
from millrace.llm.batches import SPANS_SCHEMA, apply_text_udf
from millrace.llm.frames import row_key, settle, fetch_texts, attach_results
from millrace.llm.jaccard import jaccard_components
from millrace.llm.linking import build_neighbourhoods, with_component
from millrace.llm.minhash import Banding, set_signatures
from millrace.llm.words import Words, hash_phrases, hash_shingles, split_words
from millrace.operators.joins import lookup

BAND_ROWS = 4

_SKETCH_SCHEMA = """
    n_words int,
    paragraphs array<struct<first: int, end: int, node: bigint, buckets: array<bigint>>>,
    stretches array<struct<first: int, end: int, bucket: bigint>>
"""
_VERIFICATION_SCHEMA = """
    sets array<struct<node: bigint, payload: binary, bytes: bigint>>,
    runs array<struct<first: int, hash: bigint>>
"""
_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_SCHEMA}"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Text is split on whitespace and ASCII-lowercased, and a paragraph is a line of at least
    ``min_words`` words. Paragraphs match if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``threshold``; LSH finds a pair at the threshold with probability
    ``recall``. A paragraph is removed if its connected component includes an earlier document. Any
    window of ``min_words`` words is removed if it occurs in an earlier document, by 64-bit hash.

    Adds ``n_words`` (before removal), ``n_removed``, ``removed_spans`` (in code points of the
    original text) and ``earlier_ids``, the documents where the removed passages first occur.
    Whitespace around a removed span is preserved.

    Null text is treated and returned as empty. Short texts are unchanged, and long texts are not
    truncated. Rows that share an id, such as duplicate rows, count as one document and are not
    deduplicated against each other. Null ids sort last. Empty input gives empty output. Other
    columns are preserved, unless overwritten by an output column.
    """
    banding = Banding.tuned(threshold, recall, BAND_ROWS)
    sketch_cols = apply_text_udf(
        partial(_compute_sketches, banding, min_words, shingle_words), _SKETCH_SCHEMA
    )
    keyed = docs.select(row_key().alias("key"), "text")
    sketches = settle(keyed.withColumns(sketch_cols).drop("text"))
    paragraphs = sketches.select("key", F.inline("paragraphs"))
    neighbours = build_neighbourhoods(
        paragraphs.select("node", F.explode("buckets").alias("bucket"))
    )

    candidates = _find_candidate_paragraphs(paragraphs, neighbours).join(
        _find_candidate_ranges(sketches), "key", "full"
    )
    verification_cols = apply_text_udf(
        partial(_build_verification_data, min_words, shingle_words),
        _VERIFICATION_SCHEMA,
        F.col("paragraphs"),
        F.col("stretches"),
    )
    verification_data = settle(
        fetch_texts(docs, settle(candidates))
        .withColumns(verification_cols)
        .select("key", *verification_cols)
    )
    components = jaccard_components(
        neighbours, verification_data.select(F.inline("sets")), threshold
    )

    windows = verification_data.select("key", F.inline("runs")).withColumn(
        "end", F.col("first") + min_words
    )
    whole_texts = sketches.filter(F.col("n_words") >= min_words).select(
        "key", "key.text_hash", F.lit(0).alias("first"), F.col("n_words").alias("end")
    )
    duplicates = (
        _find_later_occurrences(
            with_component(paragraphs.drop("buckets"), components), "component"
        )
        .union(_find_later_occurrences(windows, "hash"))
        .union(_find_later_occurrences(whole_texts, "text_hash"))
    )
    removals = duplicates.groupBy("key").agg(
        F.collect_set(_span()).alias("spans"),
        F.sort_array(F.collect_set("earliest")).alias("earlier_ids"),
    )

    def build_columns(result: Column) -> dict[str, Column]:
        earlier_ids = F.coalesce(result["earlier_ids"], F.array())
        return apply_text_udf(_remove_spans, _RESULT_SCHEMA, result["spans"]) | {
            "earlier_ids": earlier_ids
        }

    return attach_results(docs, settle(removals), build_columns)


def _span() -> Column:
    return F.struct("first", "end")


def _find_candidate_paragraphs(
    paragraphs: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return one span for each distinct paragraph with an LSH collision, grouped by document."""
    colliding = lookup(
        paragraphs, neighbours.select("node").distinct(), "node", how="inner"
    )
    occurrences = colliding.groupBy("node").agg(
        F.min(F.struct("key", "first", "end")).alias("place")
    )
    return (
        occurrences.select("place.*")
        .groupBy("key")
        .agg(F.collect_list(_span()).alias("paragraphs"))
    )


def _find_candidate_ranges(sketches: DataFrame) -> DataFrame:
    """Find window start ranges sharing a minimizer with another text, in each text's first copy."""
    ranges = sketches.select("key.*", F.inline("stretches"))
    bucket_stats = ranges.groupBy("bucket").agg(
        (F.min("text_hash") < F.max("text_hash")).alias("hit")
    )
    colliding = lookup(
        ranges, bucket_stats.filter("hit").drop("hit"), "bucket", how="inner"
    )
    ranges_by_text = colliding.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.collect_set(_span()).alias("stretches")
    )
    return ranges_by_text.select(
        F.struct("doc_id", "text_hash").alias("key"), "stretches"
    )


def _find_later_occurrences(occurrences: DataFrame, cluster_col: str) -> DataFrame:
    """Return spans whose cluster also occurs in an earlier document, with the ``earliest`` id."""
    doc_order = F.coalesce(F.col("key.doc_id").cast("bigint"), F.lit((1 << 63) - 1))
    id_bounds = occurrences.groupBy(cluster_col).agg(
        F.min(doc_order).alias("earliest"), F.max(doc_order).alias("latest")
    )
    shared_clusters = id_bounds.filter(F.col("earliest") < F.col("latest")).drop(
        "latest"
    )
    duplicates = lookup(occurrences, shared_clusters, cluster_col, how="inner").filter(
        doc_order > F.col("earliest")
    )
    return duplicates.select("key", "first", "end", "earliest")


def _compute_sketches(
    banding: Banding, min_words: int, shingle_words: int, texts: list[bytes]
) -> tuple:
    words = split_words(texts)
    line_offsets = words.runs_between(b"")
    long_lines = np.flatnonzero(np.diff(line_offsets) >= min_words)
    starts = line_offsets[long_lines]
    ends = line_offsets[long_lines + 1]
    signatures = set_signatures(
        *hash_shingles(words.hashes, starts, ends, shingle_words), banding.size
    )
    paragraphs = _to_text_spans(
        words,
        starts,
        ends,
        node=hash_phrases(words.hashes, starts, ends).view(np.int64),
        buckets=banding.buckets(signatures, np.ones(len(long_lines), bool)),
    )
    return np.diff(words.offsets), paragraphs, _find_minimizer_ranges(words, min_words)


def _find_minimizer_ranges(words: Words, run_words: int) -> pa.ListArray:
    """Return the ranges of window starts that share a minimizer, with that shingle's hash."""
    width = max(run_words // 3, 1)
    positions = np.arange(max(len(words.hashes) - width + 1, 0))
    terms = hash_phrases(words.hashes, positions, positions + width)
    # Compute the sliding minimum by doubling, with each shingle's position packed in the low bits.
    minima = terms >> 32 << 32 | positions.astype(np.uint64)
    covered = 1
    window_size = run_words - width + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - run_words + 1, 0)
    )
    minimizer_positions = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
    boundaries = find_run_offsets(minimizer_positions)
    buckets = terms[minimizer_positions[boundaries[:-1]]].view(np.int64)
    return _to_text_spans(
        words, starts[boundaries[:-1]], starts[boundaries[1:] - 1] + 1, bucket=buckets
    )


def _build_verification_data(
    run_words: int,
    shingle_words: int,
    texts: list[bytes],
    paragraphs: pa.Array,
    stretches: pa.Array,
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the shingle sets of candidate paragraphs and the hashes of candidate windows."""
    words = split_words(texts)
    starts, ends = _to_batch_ranges(words, paragraphs)
    terms, counts = hash_shingles(words.hashes, starts, ends, shingle_words)
    payloads = [
        np.unique(terms[start:end]).tobytes()
        for start, end in pairwise(lengths_to_offsets(counts))
    ]
    shingle_sets = to_struct_list_array(
        np.searchsorted(starts, words.offsets),
        node=hash_phrases(words.hashes, starts, ends).view(np.int64),
        payload=pa.array(payloads, pa.binary()),
        bytes=pa.array(map(len, payloads), pa.int64()),
    )
    starts, ends = _to_batch_ranges(words, stretches)
    window_starts = concat_ranges(starts, ends - starts)
    offsets = np.searchsorted(window_starts, words.offsets)
    windows = to_struct_list_array(
        offsets,
        first=window_starts - np.repeat(words.offsets[:-1], np.diff(offsets)),
        hash=hash_phrases(words.hashes, window_starts, window_starts + run_words).view(
            np.int64
        ),
    )
    return shingle_sets, windows


def _remove_spans(texts: list[bytes], spans: pa.Array) -> tuple:
    words = split_words(texts)
    span_starts, span_ends = _to_batch_ranges(words, spans)
    byte_starts, byte_ends = merge_ranges(
        words.starts[span_starts], words.ends[span_ends - 1]
    )
    offsets = np.searchsorted(byte_starts, words.text_starts)
    cleaned_texts = []
    for (text_start, text_end), (first, last) in zip(
        pairwise(words.text_starts), pairwise(offsets)
    ):
        retained_ranges = zip(
            [text_start, *byte_ends[first:last]],
            [*byte_starts[first:last], text_end - 1],
        )
        cleaned_texts.append(
            b"".join([words.data[a:b] for a, b in retained_ranges]).decode(
                errors="replace"
            )
        )
    removed_counts = np.searchsorted(words.starts, byte_ends) - np.searchsorted(
        words.starts, byte_starts
    )
    return (
        cleaned_texts,
        np.diff(words.offsets),
        np.diff(lengths_to_offsets(removed_counts)[offsets]),
        to_struct_list_array(
            offsets,
            start=words.code_points(byte_starts),
            end=words.code_points(byte_ends),
        ),
    )


def _to_text_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, **extra_fields: object
) -> pa.ListArray:
    """Convert sorted batch-level word ranges to a list of text-relative spans for each text."""
    offsets = np.searchsorted(starts, words.offsets)
    base_offsets = np.repeat(words.offsets[:-1], np.diff(offsets))
    return to_struct_list_array(
        offsets, first=starts - base_offsets, end=ends - base_offsets, **extra_fields
    )


def _to_batch_ranges(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`_to_text_spans`. The span lists may be null or unsorted."""
    base_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    return starts[order], ends[order]
