"""Minimax contiguous sharding: partition ordered groups to minimise the largest shard's size.

Spark computes each group's byte offset with a running sum of sizes. Greedily checking a capacity
then takes one offset lookup per shard, so the binary search reads a few pages around the split
points instead of all groups. No Python runs on the executors.
"""

from bisect import bisect_right
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import join_back, row_key, settle, text_bytes
from millrace.operators.joins import lookup
from millrace.operators.ordered import running_sum, with_running_columns

# A page holds the groups overlapping a byte range of this size, which also bounds its group count.
PAGE_BYTES = 1 << 20
PAGES_PER_READ = 32
MAX_CACHED_PAGES = 256


class SplitPoint(NamedTuple):
    """The byte offset and row offset at which a group starts."""

    byte: int
    row: int


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, the zero-based position within the shard.

    A document's size is its UTF-8 byte length plus one. Identical texts form a group that is never
    split. Groups are ordered by minimum id and partitioned into contiguous ranges that minimise the
    largest shard. Shards are filled greedily, so a group larger than the average shard size can
    leave the last shards empty. Slots in a large group are still assigned by multiple tasks.

    Null text is treated as empty, and a long text is just a large group. Null ids sort first, and
    ties are broken by text hash. Duplicate rows each get their own slot. Empty input gives empty
    output. Other columns are preserved, unless overwritten by an output column.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.length(text_bytes()).cast("bigint") + 1
    offsets = _compute_offsets(docs.select(row_key().alias("key"), size.alias("size")))
    splits = find_minimax_splits(offsets.filter("leads_group"), n_shards)
    shard = (
        F.size(
            F.filter(
                _long_array_literal([split.byte for split in splits]),
                lambda start: start <= F.col("byte"),
            )
        )
        - 1
    )
    slot = F.col("row") - _long_array_literal([split.row for split in splits])[shard]
    assignments = offsets.select(
        "key", "size", shard.alias("shard"), slot.alias("slot")
    )

    def build_columns(result: Column, duplicate_index: Column) -> dict[str, Column]:
        return {
            "size": result["size"],
            "shard": result["shard"],
            "slot": result["slot"] + duplicate_index,
        }

    return join_back(docs, assignments, build_columns)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def find_minimax_splits(groups: DataFrame, n_shards: int) -> list[SplitPoint]:
    """Find the start of each shard, given each group's ``byte``, ``row`` and ``group_end``."""
    size_aggs = F.max("group_end"), F.max(F.col("group_end") - F.col("byte"))
    total, max_group_size = (value or 0 for value in groups.agg(*size_aggs).first())
    cache = _PageCache(groups, total)

    def try_pack(capacity: int) -> list[SplitPoint] | None:
        """Pack shards greedily and return their split points, or None if the groups do not fit."""
        splits = [SplitPoint(0, 0)]
        while splits[-1].byte + capacity < total:
            if len(splits) == n_shards:
                return None
            splits.append(cache.group_at(splits[-1].byte + capacity, stride=capacity))
        return splits

    avg_shard_size = -(-total // n_shards)
    low = max(avg_shard_size, max_group_size)
    high = avg_shard_size + max_group_size
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if try_pack(mid) else (mid + 1, high)
    return try_pack(low)


def _compute_offsets(df: DataFrame) -> DataFrame:
    """Compute each key's byte and row offsets. ``group_end`` is valid for a group's first key."""
    key_stats = settle(df.groupBy("key", "size").agg(F.count("*").alias("rows")))
    key_stats = key_stats.select(
        "*", "key.*", (F.col("size") * F.col("rows")).alias("bytes")
    )
    groups = key_stats.groupBy("text_hash").agg(
        F.min("key").alias("first_key"), F.sum("bytes").alias("group_bytes")
    )
    running_sums = {
        "byte_end": running_sum(F.col("bytes")),
        "row_end": running_sum(F.col("rows")),
    }
    cumulative = with_running_columns(
        lookup(key_stats, groups, "text_hash"),
        [],
        ["first_key", "doc_id"],
        running_sums,
    )
    byte_offset = F.col("byte_end") - F.col("bytes")
    offsets = cumulative.select(
        "key",
        "size",
        byte_offset.alias("byte"),
        (F.col("row_end") - F.col("rows")).alias("row"),
        (F.col("key") == F.col("first_key")).alias("leads_group"),
        (byte_offset + F.col("group_bytes")).alias("group_end"),
    )
    return settle(offsets)


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


class _PageCache:
    """A bounded page cache over the groups table, for looking up groups by byte offset."""

    def __init__(self, groups: DataFrame, total: int):
        self._groups, self._total = groups, total
        self._pages: dict[int, list[SplitPoint]] = {}

    def group_at(self, offset: int, stride: int) -> SplitPoint:
        """Return the start of the group at ``offset``. A miss prefetches every ``stride`` bytes."""
        if offset // PAGE_BYTES not in self._pages:
            prefetch_offsets = range(offset, self._total, stride)[:PAGES_PER_READ]
            self._read({position // PAGE_BYTES for position in prefetch_offsets})
        starts = self._pages[offset // PAGE_BYTES]
        return starts[bisect_right(starts, offset, key=lambda split: split.byte) - 1]

    def _read(self, pages: set[int]) -> None:
        overlap_filters = [
            (F.col("byte") < (page + 1) * PAGE_BYTES)
            & (F.col("group_end") > page * PAGE_BYTES)
            for page in pages
        ]
        rows = (
            self._groups.filter(reduce(or_, overlap_filters))
            .select("byte", "row")
            .collect()
        )
        if len(self._pages) >= MAX_CACHED_PAGES:
            self._pages.clear()
        self._pages.update(
            dict.fromkeys(pages, sorted(SplitPoint(*row) for row in rows))
        )
