"""Log compaction, record counts and consumer offset tracking for topics."""

from collections.abc import Callable, Iterable, Sequence
from heapq import nlargest
from itertools import pairwise
from math import inf
from operator import ge, lt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.times import floor_div
from millrace.operators.codecs import with_parsed_body
from millrace.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    key_lookup,
    lookup,
)
from millrace.operators.ordered import running_min, running_sum, with_running_columns
from millrace.schemas import as_struct
from millrace.scratch import materialize
from millrace.sources.broker import Offsets
from millrace.sources.topics import PARTITION_KEY

# Offsets per pre-aggregated block, and blocks scanned per task, in pending_records.
_OFFSETS_PER_BLOCK = 1 << 10
_BLOCKS_PER_SLICE = 1 << 12

# A pushdown filter has one predicate per run of partitions. The start and end offset filters must
# fit into one generated method of 8,000 bytes, or the JVM will not JIT-compile the stage.
_TARGET_RUN_COUNT = 16


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, deduplicating map-side before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key and partition, unless it is a tombstone (null body).

    Records without a key are dropped.
    """
    keyed = records.where(F.col("msg_key").isNotNull())
    latest = latest_by_key(keyed, ["msg_key", *PARTITION_KEY], ["offset_no"])
    return latest.where(F.col("msg_body").isNotNull())


def split_keyed_lines(lines: DataFrame, column: str, separator: str = ":") -> DataFrame:
    """Add ``msg_key`` and ``msg_body`` from ``key:value`` lines; no separator means a null key."""
    line = F.col(column)
    pos = F.instr(line, separator)
    body = F.when(pos > 0, F.substr(line, pos + len(separator))).otherwise(line)
    return lines.withColumns(
        {"msg_key": F.when(pos > 0, F.left(line, pos - 1)), "msg_body": body}
    )


def global_table(
    records: DataFrame, key: str, value: str, value_type: str
) -> DataFrame:
    """Materialize a changelog topic as a full lookup table with columns ``key`` and ``value``.

    The latest record for a key, across all partitions, upserts or deletes it. Lookups use a
    broadcast join if the table is small enough, and a shuffle join otherwise.
    """
    order = ["record_ts", "partition_no", "offset_no"]
    changes = records.where(F.col("msg_key").isNotNull()).select(
        F.col("msg_key").alias(key),
        F.col("msg_body").cast(value_type).alias(value),
        *order,
    )
    snapshot = latest_by_key(changes, [key], order).where(F.col(value).isNotNull())
    return broadcast_if_small(materialize(snapshot.select(key, value)))


def count_by_key(records: DataFrame) -> DataFrame:
    """Count ``records`` per topic and key; null keys form one group."""
    return records.groupBy("topic", "msg_key").agg(F.count("*").alias("records"))


def count_by_field(records: DataFrame, field: str) -> DataFrame:
    """Count ``records`` per string value of a body field; missing values form one group."""
    parsed = with_parsed_body(records, f"`{field}` string")
    return parsed.groupBy(F.col("body")[field].alias(field)).agg(
        F.count("*").alias("records")
    )


def next_offsets(records: DataFrame, consumer: str, *extra_aggs: Column) -> DataFrame:
    """Build the offset ledger rows for a ``consumer`` that has read ``records``.

    A partition's ``next_offset`` is its maximum offset plus one. ``extra_aggs`` adds more columns.
    """
    partitions = records.groupBy(F.lit(consumer).alias("consumer"), *PARTITION_KEY)
    return partitions.agg((F.max("offset_no") + 1).alias("next_offset"), *extra_aggs)


def stored_offsets(ledger: DataFrame, consumer: str) -> Offsets:
    """Return the committed offset of ``consumer`` for each partition that has one in the ledger."""
    committed = ledger.where(F.col("consumer") == consumer).dropna(subset="next_offset")
    return {
        (row.topic, row.partition_no): row.next_offset for row in committed.collect()
    }


def resume_from_offsets(
    records: DataFrame, ledger: DataFrame, consumer: str
) -> DataFrame:
    """Return the records that ``consumer`` has not read, with their partition's ``start_offset``.

    A partition without a committed offset starts at 0.
    """
    return offset_ranges(records, stored_offsets(ledger, consumer))


def offset_ranges(
    records: DataFrame, starts: Offsets, ends: Offsets | None = None
) -> DataFrame:
    """Add each partition's ``start_offset`` (default 0) and keep the records at or after it.

    If ``ends`` is given, only its partitions are kept, up to their end offset (exclusive). The
    bounds are pushed down to the scan so that it skips files and row groups outside them.
    """
    bounded = records if ends is None else _filter_before_offsets(records, ends)
    joined = _with_offsets(
        bounded.where(_build_pushdown_filter(starts, ge, min)), starts, "start_offset"
    )
    return joined.fillna({"start_offset": 0}).where(
        F.col("offset_no") >= F.col("start_offset")
    )


def consumed_records(records: DataFrame, ledger: DataFrame, consumer: str) -> DataFrame:
    """Return the records below the committed offsets of ``consumer``."""
    return _filter_before_offsets(records, stored_offsets(ledger, consumer))


def pending_records(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add consumer lag to each ledger row: ``pending``, ``oldest_pending_ts`` and ``end_offset``.

    Joining records to ledger rows would duplicate the log once per consumer. Instead, the log is
    pre-aggregated into offset blocks, keeping individual records only in blocks that contain a
    consumer's offset. One reverse pass over each partition then computes the lag of all consumers.
    """
    consumers = ledger.withColumn("_offset", F.coalesce("next_offset", F.lit(0)))
    blocks = materialize(_offset_blocks(records, consumers))
    negated_offset = -F.col("_offset")
    totals = with_running_columns(
        blocks.unionByName(consumers, allowMissingColumns=True),
        PARTITION_KEY,
        [negated_offset, F.col("consumer").asc_nulls_first()],
        {
            "pending": running_sum(F.coalesce("_records", F.lit(0))),
            "oldest_pending_ts": running_min(F.col("_oldest")),
        },
        slice_by=floor_div(negated_offset, _OFFSETS_PER_BLOCK * _BLOCKS_PER_SLICE),
    )
    end_offsets = blocks.groupBy(*PARTITION_KEY).agg(F.max("_end").alias("end_offset"))
    lags = lookup(
        totals.where(F.col("consumer").isNotNull()), end_offsets, *PARTITION_KEY
    )
    return lags.select(*ledger.columns, "end_offset", "pending", "oldest_pending_ts")


def _filter_before_offsets(records: DataFrame, ends: Offsets) -> DataFrame:
    bounded = _with_offsets(
        records.where(_build_pushdown_filter(ends, lt, max)), ends, "_end"
    )
    return bounded.where(F.col("offset_no") < F.col("_end")).drop("_end")


def _build_pushdown_filter(
    bounds: Offsets,
    compare: Callable[[Column, int], Column],
    merge_bounds: Callable[[Iterable[int]], int],
) -> Column:
    """Build a pushdown predicate whose size is bounded regardless of the partition count.

    The predicate is only an optimization and is followed by an exact per-partition filter, so
    adjacent partitions can share their least restrictive bound, chosen by ``merge_bounds``.
    """
    topic = F.col("topic")
    partition_no = F.col("partition_no")
    offset = F.col("offset_no")
    predicate = F.lit(True)
    for run in _partition_runs(bounds):
        (topic_name, first), (_, last) = run[0], run[-1]
        outside_run = (
            (topic != topic_name) | (partition_no < first) | (partition_no > last)
        )
        predicate &= outside_run | compare(offset, merge_bounds(map(bounds.get, run)))
    return predicate


def _partition_runs(bounds: Offsets) -> list[list[tuple[str, int]]]:
    """Group consecutive partitions into runs, splitting where adjacent bounds differ most.

    A partition without a bound always ends a run. If that produces too many runs, those with the
    most offsets below their bounds are kept.
    """
    partitions = sorted(partition for partition in bounds if None not in partition)
    deltas = [abs(bounds[t, n] - bounds.get((t, n - 1), inf)) for t, n in partitions]
    splits = nlargest(
        max(_TARGET_RUN_COUNT, deltas.count(inf)),
        range(len(deltas)),
        key=deltas.__getitem__,
    )
    runs = [
        partitions[start:end]
        for start, end in pairwise([*sorted(splits), len(partitions)])
    ]
    return nlargest(
        _TARGET_RUN_COUNT, runs, key=lambda run: len(run) * min(map(bounds.get, run))
    )


def _with_offsets(records: DataFrame, offsets: Offsets, name: str) -> DataFrame:
    schema = as_struct(f"topic string, partition_no bigint, {name} bigint")
    rows = [
        dict(zip(schema.names, (*partition, offset)))
        for partition, offset in offsets.items()
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    offsets_df = records.sparkSession.createDataFrame(table)
    is_small = table.nbytes <= BROADCAST_LIMIT_BYTES
    return lookup(
        records, F.broadcast(offsets_df) if is_small else offsets_df, *PARTITION_KEY
    )


def _offset_blocks(records: DataFrame, consumers: DataFrame) -> DataFrame:
    """Aggregate records into blocks that start at ``_offset`` and never span a consumer offset."""
    block = floor_div(F.col("_offset"), _OFFSETS_PER_BLOCK).alias("_block")
    consumer_blocks = broadcast_if_small(
        consumers.select(*PARTITION_KEY, block).distinct()
    )
    bucketed = records.withColumn(
        "_block", floor_div(F.col("offset_no"), _OFFSETS_PER_BLOCK)
    )
    flagged = key_lookup(
        bucketed, consumer_blocks, *PARTITION_KEY, "_block", flag="_occupied"
    )
    block_start = F.when(F.col("_occupied"), F.col("offset_no"))
    block_start = block_start.otherwise(F.col("_block") * _OFFSETS_PER_BLOCK)
    return flagged.groupBy(*PARTITION_KEY, block_start.alias("_offset")).agg(
        F.count("*").alias("_records"),
        F.min("record_ts").alias("_oldest"),
        (F.max("offset_no") + 1).alias("_end"),
    )
