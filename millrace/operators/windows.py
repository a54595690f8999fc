"""Tumbling windows over epoch milliseconds, for both batch and streaming DataFrames.

Windows are epoch-aligned, with an inclusive start and an exclusive end. All aggregates use partial
aggregation before the shuffle, so a hot key shuffles only one row per window and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import clamp
from millrace.functions.times import MAX_EPOCH_MS, shift_epoch_ms, window_start
from millrace.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_columns,
)

EVENT_TIME = "event_time"
WINDOW_START = "window_start_ms"
STATISTICS = ("readings", "total", "mean", "lowest", "highest", "last_ms")
STATISTICS_SCHEMA = """
    readings bigint, total double, mean double, lowest double, highest double, last_ms bigint
"""


def with_watermark(
    stream: DataFrame, time_col: str, grace_ms: int | None = 0
) -> DataFrame:
    """Add ``event_time`` with a watermark ``grace_ms`` behind the maximum ``time_col`` seen.

    The initial watermark is the epoch and would drop older rows even in the first batch, so
    out-of-range timestamps are clamped for watermarking. They are still assigned to their original
    windows. If ``grace_ms`` is None, the stream is returned unchanged and windows never close.
    """
    if grace_ms is None:
        return stream
    events = stream.withColumn(
        EVENT_TIME, F.timestamp_millis(clamp(F.col(time_col), 1, MAX_EPOCH_MS))
    )
    return events.withWatermark(EVENT_TIME, f"{grace_ms} milliseconds")


def tumbling(
    df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key and tumbling window, identified by ``window_start_ms``.

    On a stream from :func:`with_watermark`, closed windows are evicted from state, and append mode
    emits each of them once. Without a watermark, windows stay open indefinitely.
    """
    start = window_start(F.col(time_col), size_ms).alias(WINDOW_START)
    if not (df.isStreaming and EVENT_TIME in df.columns):
        return df.groupBy(*keys, start).agg(*aggregates)
    window = F.window(EVENT_TIME, f"{size_ms} milliseconds")
    windows = df.groupBy(*keys, start, window).agg(*aggregates)
    return windows.withColumn(EVENT_TIME, F.window_time("window")).drop("window")


def tumbling_count(
    df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int
) -> DataFrame:
    """Count the rows per key and window as ``readings``."""
    return tumbling(df, keys, time_col, size_ms, F.count("*").alias("readings"))


def tumbling_average(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time_col: str,
    size_ms: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``readings``, ``total``, ``mean`` and any ``extra_aggs`` per key and window."""
    base_aggs = F.count(value_col).alias("readings"), F.sum(value_col).alias("total")
    return _with_mean(tumbling(df, keys, time_col, size_ms, *base_aggs, *extra_aggs))


def tumbling_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, time_col: str, size_ms: int
) -> DataFrame:
    """Extend :func:`tumbling_average` with ``lowest``, ``highest`` and ``last_ms`` (latest time)."""
    min_max = F.min(value_col).alias("lowest"), F.max(value_col).alias("highest")
    return tumbling_average(
        df,
        keys,
        value_col,
        time_col,
        size_ms,
        *min_max,
        F.max(time_col).alias("last_ms"),
    )


def single_row_stats(
    df: DataFrame, value_col: str, time_col: str, size_ms: int
) -> DataFrame:
    """Convert each row to the :func:`tumbling_stats` of a window containing only that row."""
    value_stats = {
        name: F.col(value_col) for name in ("total", "mean", "lowest", "highest")
    }
    window_cols = {
        WINDOW_START: window_start(F.col(time_col), size_ms),
        "last_ms": F.col(time_col),
    }
    return df.withColumns({**window_cols, "readings": F.lit(1), **value_stats}).drop(
        value_col, time_col
    )


def running_stats(
    partial_stats: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute cumulative statistics over each window's partial aggregates, sorted by ``order_by``."""
    running_aggs = {
        "readings": running_sum(F.col("readings")),
        "total": running_sum(F.col("total")),
        "lowest": running_min(F.col("lowest")),
        "highest": running_max(F.col("highest")),
        "last_ms": running_max(F.col("last_ms")),
    }
    return _with_mean(
        with_running_columns(
            partial_stats, [*keys, WINDOW_START], order_by, running_aggs
        )
    )


def combine_stats(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial :func:`tumbling_stats` results into one row per key and window."""
    merged = partial_stats.groupBy(*keys, WINDOW_START).agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.max("last_ms").alias("last_ms"),
    )
    return _with_mean(merged)


def has_ended(size_ms: int, stream_time_ms: int | None) -> Column:
    """Return whether a window ends at or before ``stream_time_ms``. The result is never null."""
    return (
        shift_epoch_ms(F.col(WINDOW_START), size_ms) <= F.lit(stream_time_ms)
    ).eqNullSafe(True)


def split_closed_windows(
    windows: DataFrame, size_ms: int, stream_time_ms: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split windows into ``(closed, open)`` as of ``stream_time_ms``."""
    is_closed = has_ended(size_ms, stream_time_ms)
    return windows.filter(is_closed), windows.filter(~is_closed)


def _with_mean(windows: DataFrame) -> DataFrame:
    return windows.withColumn("mean", F.try_divide("total", "readings"))
