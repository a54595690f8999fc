"""Benchmark decontamination using one Aho-Corasick automaton over all test questions and answers.

Each normalised word is encoded as a single symbol derived from its hash, which needs a sixth of the
states and transitions of a character-level automaton. Candidate matches are then verified against
the actual words.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.llm.arrays import merge_ranges, lengths_to_offsets, to_struct_list_array
from millrace.llm.batches import SPANS_SCHEMA, apply_text_udf
from millrace.llm.frames import settle, text_bytes, unique_column_name
from millrace.llm.words import WHITESPACE_AND_PUNCTUATION, Words, split_words
from millrace.operators.joins import broadcast_if_small, lookup

WindowIndex = dict[bytes, set[str | None]]

_HIT_COLUMN_TYPES = {"hit_spans": SPANS_SCHEMA, "item_ids": "array<string>"}
_RESULT_SCHEMA = f"""
    n_words bigint, n_hit bigint, hit_spans {SPANS_SCHEMA}, item_ids array<string>, contaminated boolean
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_benchmark_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Text is split into words on ASCII whitespace and punctuation, and A-Z is lowercased. A window is
    any ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    Adds ``n_words``; ``n_hit``, the number of words covered by a matching window; ``hit_spans``,
    their code point spans in the original text; ``item_ids``, the matched item ids as sorted
    strings; and ``contaminated``, true if ``n_hit`` is positive and at least ``min_percent``
    percent of ``n_words``.

    Documents are scanned once, without a shuffle. The automaton is broadcast and is many times
    larger than its input, so that input is capped at ``max_benchmark_bytes``. A larger benchmark is
    split into chunks and takes one scan per chunk, with the same result. Only the hits are
    materialized between scans, and they are joined to the documents for the final scan.

    Null and empty texts have no words and are never flagged, long texts are scanned in full, and
    duplicate rows get identical results. An item with no words matches nothing; one with a null id
    still matches but is omitted from ``item_ids``. An empty benchmark flags nothing, and empty input
    produces empty output. Other columns pass through unless overwritten by an output column.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    chunks = _chunk_items(items_df, max_benchmark_bytes)
    sc = docs.sparkSession.sparkContext
    matcher = sc.broadcast(_build_matcher(next(chunks), window_words))
    hit_dfs = []
    for chunk in chunks:
        hit_dfs.append(_materialize_hits(docs, matcher))
        matcher.destroy()
        matcher = sc.broadcast(_build_matcher(chunk, window_words))
    if not hit_dfs:
        return _scan_documents(docs, matcher, min_percent)
    digest_col = unique_column_name(docs, "_digest")
    prior_col = unique_column_name(docs, "_earlier")
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMN_TYPES
    ]
    prior_hits = reduce(DataFrame.union, hit_dfs).groupBy(
        F.col("digest").alias(digest_col)
    )
    prior_hits = broadcast_if_small(
        settle(prior_hits.agg(F.struct(*agg_exprs).alias(prior_col)))
    )
    joined_df = lookup(
        docs.withColumn(digest_col, F.sha2(text_bytes(), 256)), prior_hits, digest_col
    )
    return _scan_documents(joined_df, matcher, min_percent, F.col(prior_col)).drop(
        digest_col, prior_col
    )


def _scan_documents(
    docs: DataFrame,
    matcher: Broadcast,
    min_percent: int,
    prior_hits: Column | None = None,
) -> DataFrame:
    """Add one automaton's results to ``docs``, merged with the optional ``prior_hits`` struct."""
    hit_cols = [F.array().cast(data_type) for data_type in _HIT_COLUMN_TYPES.values()]
    if prior_hits is not None:
        hit_cols = [
            F.coalesce(prior_hits[name], default)
            for name, default in zip(_HIT_COLUMN_TYPES, hit_cols)
        ]
    return docs.withColumns(
        apply_text_udf(
            partial(_scan_batch, matcher, min_percent), _RESULT_SCHEMA, *hit_cols
        )
    )


def _materialize_hits(docs: DataFrame, matcher: Broadcast) -> DataFrame:
    """Materialize one automaton's hits, with one row per matching text, keyed by ``digest``."""
    matched_df = _scan_documents(docs.select("text"), matcher, 0).filter(
        F.col("n_hit") > 0
    )
    return settle(
        matched_df.select(
            F.sha2(text_bytes(), 256).alias("digest"), *_HIT_COLUMN_TYPES
        ).distinct()
    )


def _chunk_items(items_df: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more chunks of up to ``max_bytes``; an oversized item gets its own chunk."""
    chunk, chunk_bytes = [], 0
    for item in items_df.toLocalIterator():
        chunk_bytes += len(item.text) + 1
        if chunk and chunk_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], len(item.text) + 1
        chunk.append(item)
    yield chunk


def _build_matcher(
    items: list[Row], window_words: int
) -> tuple[ahocorasick.Automaton, WindowIndex]:
    """Build an automaton that reports match lengths, and an index from windows to item ids."""
    words = split_words([item.text for item in items], WHITESPACE_AND_PUNCTUATION)
    symbols = _encode_symbols(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    window_index = defaultdict(set)
    for item, (first, end) in zip(items, pairwise(words.offsets.tolist())):
        width = min(window_words, end - first)
        for start in range(first, end - width + 1) if width else ():
            automaton.add_word(symbols[start : start + width])
            window_index[_extract_phrase(words, start, start + width)].add(item.item_id)
    automaton.make_automaton()
    return automaton, dict(window_index)


def _encode_symbols(words: Words) -> str:
    return ((words.hashes >> 58) + ord("0")).astype(np.uint8).tobytes().decode("ascii")


def _extract_phrase(words: Words, first: int, end: int) -> bytes:
    byte_spans = zip(words.starts[first:end].tolist(), words.ends[first:end].tolist())
    return b" ".join([words.data[start:stop] for start, stop in byte_spans]).lower()


def _scan_batch(
    matcher: Broadcast,
    min_percent: int,
    texts: list[bytes],
    spans: pa.Array,
    item_ids: pa.Array,
) -> tuple:
    """Run the automaton over each text, merging hits with the prior ``spans`` and ``item_ids``."""
    automaton, window_index = matcher.value
    words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
    symbols = _encode_symbols(words)
    item_id_sets = [set(ids) for ids in item_ids.to_pylist()]
    hits = _to_byte_spans(words, spans)
    for doc_item_ids, (first, end) in zip(
        item_id_sets, pairwise(words.offsets.tolist())
    ):
        for last, width in automaton.iter(symbols[first:end]) if window_index else ():
            stop = first + last + 1
            if matched_ids := window_index.get(
                _extract_phrase(words, stop - width, stop)
            ):
                hits.append((words.starts[stop - width], words.ends[stop - 1]))
                doc_item_ids.update(matched_ids)
    starts, ends = merge_ranges(*np.array(hits, np.int64).reshape(-1, 2).T)
    offsets = np.searchsorted(starts, words.text_starts)
    words_per_span = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    n_words = np.diff(words.offsets)
    n_hit = np.diff(lengths_to_offsets(words_per_span)[offsets])
    return (
        n_words,
        n_hit,
        to_struct_list_array(
            offsets, start=words.code_points(starts), end=words.code_points(ends)
        ),
        [sorted(doc_item_ids - {None}) for doc_item_ids in item_id_sets],
        (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    )


def _to_byte_spans(words: Words, spans: pa.Array) -> list[tuple[int, int]]:
    """Convert word-aligned spans from per-text code point offsets to byte offsets in the batch."""
    byte_spans = []
    for text_index in np.flatnonzero(spans.value_lengths()):
        word_slice = slice(*words.offsets[text_index : text_index + 2])
        endpoints = zip(
            (words.starts[word_slice], words.ends[word_slice]),
            spans[text_index].values.flatten(),
        )
        byte_spans += zip(
            *[
                offsets[np.searchsorted(words.code_points(offsets), targets)]
                for offsets, targets in endpoints
            ]
        )
    return byte_spans
