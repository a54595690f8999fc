"""Tokenization and word count operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import TOKEN_PATTERN, tokens
from millrace.functions.times import window_start
from millrace.operators.joins import lookup
from millrace.operators.ordered import (
    assign_ids,
    running_count,
    with_running_columns,
    with_slices,
)


def line_split(df: DataFrame, text_col: str, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Explode ``text_col`` into one row per token, replacing it with ``word`` and 0-based ``pos``."""
    words = F.posexplode(tokens(F.col(text_col), pattern)).alias("pos", "word")
    return df.select("*", words).drop(text_col)


def word_count(words: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word."""
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def length_by_initial(words: DataFrame) -> DataFrame:
    """Sum word lengths as ``letters``, grouped by first character (``initial``)."""
    by_initial = words.groupBy(F.left("word", F.lit(1)).alias("initial"))
    return by_initial.agg(F.sum(F.length("word")).alias("letters"))


def running_word_count(
    lines: DataFrame,
    text_col: str,
    order_by: Sequence[str],
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`line_split` and add a running ``count_so_far`` per word, sorted by ``order_by``.

    Counts resume from ``prior_counts``, a :func:`word_count` result. Lines are sliced before
    tokenization, so words are shuffled only once and a frequent word is spread across all slices.
    """
    words = line_split(with_slices(lines, "_lines", order_by), text_col)
    running_aggs = {"count_so_far": running_count()}
    counts = with_running_columns(
        words, ["word"], [*order_by, "pos"], running_aggs, F.col("_lines")
    ).drop("_lines")
    if prior_counts is None:
        return counts
    total = F.col("count_so_far") + F.coalesce("occurrences", F.lit(0))
    return (
        lookup(counts, prior_counts, "word")
        .withColumn("count_so_far", total)
        .drop("occurrences")
    )


def periodic_snapshot(
    lines: DataFrame, text_col: str, time_col: str, interval_ms: int
) -> DataFrame:
    """Return each word's ``count_so_far`` at every ``tick_end``, skipping intervals with no lines.

    Words are counted per interval, and each running count is forward-filled until it next changes,
    so the cost scales with the output size. Even the most frequent word has one row per tick.
    """
    tick_end = F.timestamp_millis(
        window_start(F.unix_millis(time_col), interval_ms) + interval_ms
    )
    lines = lines.select(tick_end.alias("tick_end"), text_col)
    ticks = assign_ids(lines.select("tick_end").distinct(), "_tick", ["tick_end"])
    interval_counts = line_split(lines, text_col).groupBy("word", "tick_end").count()
    word_window = Window.partitionBy("word").orderBy("_tick")
    changes = lookup(interval_counts, ticks, "tick_end").select(
        "word",
        "_tick",
        F.sum("count").over(word_window).alias("count_so_far"),
        F.lead(F.col("_tick") - 1, default=ticks.count())
        .over(word_window)
        .alias("_last_tick"),
    )
    forward_filled = changes.withColumn(
        "_tick", F.explode(F.sequence("_tick", "_last_tick"))
    )
    return lookup(forward_filled, ticks, "_tick").select(
        "tick_end", "word", "count_so_far"
    )
