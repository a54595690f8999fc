"""Per-record stream time and late-record detection within each topic partition.

A Spark watermark is global and advances only between micro-batches. These operators are exact
instead: a record's stream time is the maximum timestamp at any lower offset in its partition.
They read their input twice, so materialize it first if it is expensive to compute.

To carry stream time over from earlier records, e.g. between micro-batches, pass the ``clocks``
that :func:`advance_partition_clocks` returned for them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import floor_div, shift_epoch_ms, window_start
from millrace.operators.joins import lookup
from millrace.operators.ordered import ROWS_PER_SLICE, max_before, with_running_columns
from millrace.sources.topics import PARTITION_KEY

CLOCK_SCHEMA = "topic string, partition_no bigint, clock_ms bigint"


def with_stream_time(
    records: DataFrame, time: str, clocks: DataFrame | None = None
) -> DataFrame:
    """Add ``stream_time_ms``, which is null if no earlier record in the partition has ``time``."""
    # Offsets are unique within a partition, so slicing by offset range bounds the slice size.
    offset_range = floor_div(F.col("offset_no"), ROWS_PER_SLICE)
    aggregates = {"stream_time_ms": max_before(F.col(time))}
    annotated = with_running_columns(
        records, PARTITION_KEY, ["offset_no"], aggregates, slice_by=offset_range
    )
    if clocks is None:
        return annotated
    joined = lookup(annotated, clocks, *PARTITION_KEY)
    stream_time = F.greatest("stream_time_ms", "clock_ms")
    return joined.withColumn("stream_time_ms", stream_time).drop("clock_ms")


def advance_partition_clocks(
    records: DataFrame, time: str, clocks: DataFrame
) -> DataFrame:
    """Return ``clocks`` advanced to each partition's maximum ``time`` in ``records``."""
    combined = clocks.unionByName(
        records.select(*PARTITION_KEY, F.col(time).alias("clock_ms"))
    )
    return combined.groupBy(*PARTITION_KEY).agg(F.max("clock_ms").alias("clock_ms"))


def with_window_end(records: DataFrame, time: str, size_ms: int) -> DataFrame:
    """Add ``window_end_ms``, the end of the tumbling window that contains ``time``."""
    return records.withColumn(
        "window_end_ms", shift_epoch_ms(window_start(F.col(time), size_ms), size_ms)
    )


def is_late(grace_ms: int = 0) -> Column:
    """Return whether ``window_end_ms + grace_ms <= stream_time_ms``. The result is never null."""
    return (
        shift_epoch_ms(F.col("window_end_ms"), grace_ms) <= F.col("stream_time_ms")
    ).eqNullSafe(True)


def drop_late(
    records: DataFrame,
    time: str,
    size_ms: int,
    grace_ms: int = 0,
    clocks: DataFrame | None = None,
) -> DataFrame:
    """Keep only the records that arrived before their window's end plus the grace period."""
    annotated = with_window_end(with_stream_time(records, time, clocks), time, size_ms)
    return annotated.filter(~is_late(grace_ms)).select(*records.columns)


def event_time(
    records: DataFrame, body_time: str, clocks: DataFrame | None = None
) -> DataFrame:
    """Add ``event_ms`` and its ``time_source``.

    Uses the record's ``body_time`` (``body``), falling back to its stream time (``partition``) and
    then its log append time (``clock``). A fallback timestamp never advances the stream time.
    """
    body_ms = F.col(body_time)
    stream_ms = F.col("stream_time_ms")
    source = F.when(body_ms.isNotNull(), "body").when(
        stream_ms.isNotNull(), "partition"
    )
    return with_stream_time(records, body_time, clocks).select(
        *records.columns,
        F.coalesce(body_ms, stream_ms, F.unix_millis("record_ts")).alias("event_ms"),
        source.otherwise("clock").alias("time_source"),
    )
