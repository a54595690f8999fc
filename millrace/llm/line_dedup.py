"""Deduplicate lines across documents using a sharded minimal perfect hash.

A single aggregation computes the document frequency of each distinct line hash. Each shard of those
hashes gets a minimal perfect hash that indexes three arrays: fingerprints, counts and owners, about
20 bytes per line. Documents probe these arrays, so line text is never shuffled or joined. Lines
found in only one document need no entry, because a fingerprint mismatch identifies them.
"""

from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    to_struct_list_array,
)
from millrace.llm.batches import apply_text_udf
from millrace.llm.frames import row_key, settle, attach_results
from millrace.llm.perfect_hash import PerfectHash
from millrace.operators.joins import lookup

MIN_SHARDS = 16
PROBES_PER_TASK = 1 << 20

_SHARD_SCHEMA = (
    "shard bigint, level_sizes array<bigint>, bits binary, "
    "fingerprints binary, counts binary, owners binary"
)
_SHARD_ARRAY_COLUMNS = ("bits", "fingerprints", "counts", "owners")
_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


class LineIndex(NamedTuple):
    """An index table with one row of arrays per shard, plus the metadata needed to probe it."""

    table: DataFrame
    shards: int
    size_bytes: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 40, lines_per_shard: int = 1 << 16
) -> LineIndex:
    """Index the line keys of at least ``min_chars`` code points that occur in more than one row.

    Text is split on line feeds. A line's key is the line with surrounding ASCII whitespace stripped
    and A-Z lowercased. Keys are identified by a 128-bit hash.
    """
    lines = docs.select(
        _owner_id().alias("owner"), _line_hashes(min_chars).alias("lines")
    )
    distinct_keys = F.array_distinct(F.arrays_zip("lines.high", "lines.low"))
    doc_keys = lines.select("owner", F.inline(distinct_keys).alias("high", "low"))
    doc_counts = doc_keys.groupBy("high", "low").agg(
        F.count("*").alias("count"), F.max("owner").alias("owner")
    )
    duplicates = settle(doc_counts.filter(F.col("count") > 1))
    n_shards = max(-(-duplicates.count() // lines_per_shard), MIN_SHARDS)
    by_shard = duplicates.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
        "shard"
    )
    table = settle(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA))
    size_bytes = (
        table.agg(F.sum(sum(F.length(name) for name in _SHARD_ARRAY_COLUMNS))).first()[
            0
        ]
        or 0
    )
    return LineIndex(table, n_shards, size_bytes, min_chars)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int = 5,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_docs`` rows, except in the highest ``doc_id``.

    Replaces ``text`` with the remaining lines, joined by line feeds, and adds ``n_lines`` (the
    original count) and ``n_dropped``. An index of up to ``max_broadcast_bytes`` is broadcast, which
    avoids shuffling the documents. For a larger index, line hashes are shuffled to their shards.

    Null or empty text counts as one empty line and is returned empty; long texts are not truncated.
    Duplicate rows count as separate documents, and all rows tied for the highest id keep the line.
    Null ids sort lowest. Empty input returns no rows. Other columns pass through, but are
    overwritten if they share a name with an output column.
    """
    if min_docs < 2:
        raise ValueError("A repeated line is in at least two documents.")
    if index.size_bytes > max_broadcast_bytes:
        return attach_results(
            docs,
            _probe_partitioned_index(docs, index, min_docs),
            lambda result: apply_text_udf(
                _drop_listed_lines, _RESULT_SCHEMA, result["line_nos"]
            ),
        )
    shards = {shard["shard"]: shard for shard in index.table.toArrow().to_pylist()}
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)
    probe = partial(
        _probe_broadcast_index,
        broadcast_shards,
        index.shards,
        index.min_chars,
        min_docs,
    )
    return docs.withColumns(apply_text_udf(probe, _RESULT_SCHEMA, _owner_id()))


def _owner_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))


def _hash_lines(
    texts: list[bytes], min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-document offsets, line numbers and hashes for keys that meet ``min_chars``."""
    counts, line_nos, digests = [], [], []
    for text in texts:
        start = len(line_nos)
        for line_no, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            # A code point has at most four bytes, so most keys need no decoding.
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                line_nos.append(line_no)
                digests.append(xxhash.xxh3_128_digest(key))
        counts.append(len(line_nos) - start)
    keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return lengths_to_offsets(counts), np.array(line_nos, np.int64), keys


def _line_hashes(min_chars: int) -> Column:
    def hash_batch(texts: list[bytes]) -> list[pa.Array]:
        offsets, line_nos, keys = _hash_lines(texts, min_chars)
        return [
            to_struct_list_array(
                offsets, line_no=line_nos, high=keys[:, 0], low=keys[:, 1]
            )
        ]

    schema = "lines array<struct<line_no: bigint, high: bigint, low: bigint>>"
    return apply_text_udf(hash_batch, schema)["lines"]


def _keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _keys(lines)
    perfect_hash = PerfectHash.build(keys.view(np.uint64))
    order = np.argsort(perfect_hash.numbers(keys.view(np.uint64)))
    counts = np.minimum(lines["count"].to_numpy(), np.iinfo(np.uint32).max)
    shard = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": keys[order, 1].astype("<i8").tobytes(),
        "counts": counts[order].astype("<u4").tobytes(),
        "owners": lines["owner"].to_numpy()[order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_shard(
    shard: Mapping, keys: np.ndarray, ids: np.ndarray, min_docs: int
) -> np.ndarray:
    """Probe a shard with line ``keys`` and document ``ids``, returning a mask of lines to drop."""
    slots = PerfectHash(shard["level_sizes"], shard["bits"]).numbers(
        keys.view(np.uint64)
    )
    return (
        (np.frombuffer(shard["fingerprints"], "<i8")[slots] == keys[:, 1])
        & (np.frombuffer(shard["counts"], "<u4")[slots] >= min_docs)
        & (np.frombuffer(shard["owners"], "<i8")[slots] != ids)
    )


def _probe_broadcast_index(
    shared: Broadcast,
    shards: int,
    min_chars: int,
    min_docs: int,
    texts: list[bytes],
    ids: pa.Array,
) -> tuple:
    offsets, line_nos, keys = _hash_lines(texts, min_chars)
    doc_ids = np.repeat(ids.to_numpy(), np.diff(offsets))
    shard_ids = keys[:, 0] % shards
    order = np.argsort(shard_ids)
    drop_mask = np.zeros(len(keys), bool)
    for start, end in pairwise(find_run_offsets(shard_ids[order])):
        indices = order[start:end]
        if shard := shared.value.get(int(shard_ids[indices[0]])):
            drop_mask[indices] = _probe_shard(
                shard, keys[indices], doc_ids[indices], min_docs
            )
    to_drop = [
        line_nos[start:end][drop_mask[start:end]].tolist()
        for start, end in pairwise(offsets)
    ]
    return _drop_lines(texts, to_drop)


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Return the ``line_nos`` to drop per row key. Hot shards are replicated to mitigate skew."""
    lines = docs.select(
        row_key().alias("key"),
        _owner_id().alias("id"),
        F.inline(_line_hashes(index.min_chars)),
    )
    shard_id = F.pmod("high", F.lit(index.shards))
    probe_id = F.monotonically_increasing_id()
    probes = settle(lines.withColumns({"shard": shard_id, "place": probe_id}))
    salt_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / PROBES_PER_TASK).alias("parts")
    )
    salt = F.pmod(F.xxhash64("place"), "parts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    salted = (
        lookup(probes, salt_counts, "shard")
        .withColumn("part", salt)
        .drop("parts", "place")
    )
    replicas = (
        index.table.join(salt_counts, "shard")
        .withColumn("part", all_salts)
        .drop("parts")
    )

    def probe_group(probe_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probe_rows), bool)
        for shard in shard_rows.to_pylist():
            drop_mask = _probe_shard(
                shard, _keys(probe_rows), probe_rows["id"].to_numpy(), min_docs
            )
        return probe_rows.filter(drop_mask).select(["key", "line_no"])

    cogrouped = salted.groupBy("shard", "part").cogroup(
        replicas.groupBy("shard", "part")
    )
    to_drop = cogrouped.applyInArrow(
        probe_group, probes.select("key", "line_no").schema
    )
    return settle(
        to_drop.groupBy("key").agg(F.collect_set("line_no").alias("line_nos"))
    )


def _drop_listed_lines(texts: list[bytes], line_nos: pa.Array) -> tuple:
    return _drop_lines(
        texts, [doc_line_nos or [] for doc_line_nos in line_nos.to_pylist()]
    )


def _drop_lines(texts: list[bytes], to_drop: list[list[int]]) -> tuple:
    cleaned = []
    for text, line_nos in zip(texts, map(set, to_drop)):
        if line_nos:
            text = b"\n".join(
                line for i, line in enumerate(text.split(b"\n")) if i not in line_nos
            )
        cleaned.append(text.decode(errors="replace"))
    return (
        cleaned,
        [text.count(b"\n") + 1 for text in texts],
        [len(line_nos) for line_nos in to_drop],
    )
