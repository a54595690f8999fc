"""Skew-tolerant row numbering and running aggregates.

A plain window function sorts all rows of a key in a single task. These operators split each key's
rows into consecutive slices instead. Each slice is processed independently and then combined with
the partial aggregates of the other slices, which take only one row per key and slice.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.positions import row_index_in_partition
from millrace.functions.times import floor_div
from millrace.scratch import materialize

Order = Sequence[Column | str]

ROWS_PER_SLICE = 1 << 14

_KEY, _SLICE, _PLACE = "_key", "_slice", "_place"


class RunningAggregate(NamedTuple):
    """A window computation split into within-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` up to and including each row."""
    return _prefix_aggregate(
        F.sum, value, lambda local, prior: F.coalesce(prior + local, local, prior), 0
    )


def running_count() -> RunningAggregate:
    """Return the row count up to and including each row."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum ``value`` up to and including each row."""
    return _prefix_aggregate(F.min, value, F.least, 0)


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` up to and including each row."""
    return _prefix_aggregate(F.max, value, F.greatest, 0)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` of the preceding rows, or null for a key's first row."""
    return _prefix_aggregate(F.max, value, F.greatest, -1)


def next_value(value: Column) -> RunningAggregate:
    """Return the next row's ``value``, which must be non-null and ascending in the sort order."""
    return RunningAggregate(
        F.lead(value).over,
        F.min(value),
        lambda first, w: F.lead(first).over(w),
        F.coalesce,
    )


def with_slices(df: DataFrame, name: str, order: Order) -> DataFrame:
    """Add ``name``, a slice ID that is non-decreasing in ``order``. Slices have a bounded size.

    Range partitioning samples its boundaries, so the result is materialized to keep IDs stable.
    """
    slice_id = floor_div(F.monotonically_increasing_id(), ROWS_PER_SLICE)
    return materialize(_sort_by_range(df, order).withColumn(name, slice_id))


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, RunningAggregate],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the running aggregates in ``columns``, computed per key in ``order``.

    ``slice_by``, e.g. an offset range, must be non-null and non-decreasing in ``order``, with a
    bounded number of rows per key and value. When it is given, ``df`` is read twice, so materialize
    an expensive input first. Without ``slice_by``, :func:`with_slices` creates evenly sized slices
    for any data distribution, at the cost of an extra shuffle.
    """
    sliced = _assign_slices(df, keys, order, slice_by)
    slice_window, key_window = _build_window_specs(order)
    summaries = [
        aggregate.across_slices(aggregate.slice_summary, key_window).alias(name)
        for name, aggregate in columns.items()
    ]
    other_slices = sliced.groupBy(_SLICE, _KEY).agg(
        F.struct(*summaries).alias("_other_slices")
    )
    output_cols = {
        name: aggregate.combine(
            aggregate.within_slice(slice_window), F.col("_other_slices")[name]
        )
        for name, aggregate in columns.items()
    }
    result = _join_slice_summaries(sliced, other_slices).withColumns(output_cols)
    return result.select(*dict.fromkeys([*df.columns, *columns]))


def time_weighted_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    time: str,
    ties: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``amount`` (``value`` * time since the key's previous row) and its running ``total``.

    A key's first row contributes zero, and its time is added as ``first_time``. ``ties`` lists
    tie-breaker columns for equal times. See :func:`with_running_columns` for ``slice_by``. With no
    negative values, the total never decreases, even through floating-point error between slices.
    """
    order = [time, *ties]
    slice_window, key_window = _build_window_specs(order)
    row_time = F.col(time).cast("double")
    zero = F.lit(0.0)
    amount = F.col(value) * F.col("_gap")
    sliced = _assign_slices(df, keys, order, slice_by).withColumn(
        "_gap", row_time - F.lag(time).over(slice_window)
    )
    sliced = sliced.withColumn(
        "_so_far",
        F.sum(F.coalesce(amount, zero)).over(_cumulative_frame(slice_window, 0)),
    )
    summaries = sliced.groupBy(_SLICE, _KEY).agg(
        F.min(time).alias("_start"),
        F.max(row_time).alias("_end"),
        F.max(F.when(F.col("_gap").isNull(), F.col(value))).alias("_first_value"),
        F.max_by("_so_far", F.struct(*order)).alias("_sum"),
    )
    # The first row of a slice is weighted by the time since the end of the previous slice.
    first_amount = F.col("_first_value") * (
        F.col("_start") - F.lag("_end").over(key_window)
    )
    increment = F.lag("_sum", default=0.0).over(key_window) + F.col("_bridge")
    summaries = summaries.withColumn(
        "_bridge", F.coalesce(first_amount, zero)
    ).withColumn("_advance", increment)
    initial_totals = summaries.select(
        _SLICE,
        _KEY,
        "_bridge",
        F.sum("_advance").over(_cumulative_frame(key_window, 0)).alias("_opening"),
        F.min("_start").over(_cumulative_frame(key_window, 0)).alias("first_time"),
    )
    return _join_slice_summaries(sliced, initial_totals).select(
        *df.columns,
        F.coalesce(amount, "_bridge").alias("amount"),
        (F.col("_opening") + F.col("_so_far")).alias("total"),
        "first_time",
    )


def assign_ids(
    df: DataFrame, name: str, order: Order = (), start: int = 1
) -> DataFrame:
    """Add consecutive IDs from ``start``, in ``order`` if given, otherwise without a shuffle.

    Each row's partition ID and index within the partition are materialized, so that a task retry
    cannot change them. Only one count per partition is collected to the driver.
    """
    rows = _sort_by_range(df, order) if order else df
    rows = rows.withColumns(
        {_SLICE: F.spark_partition_id(), _PLACE: row_index_in_partition()}
    )
    rows = materialize(rows)
    sizes = dict(rows.groupBy(_SLICE).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    first_ids = ", ".join(
        f"{first}L" for first in accumulate(preceding_sizes, initial=start)
    )
    new_id = F.expr(f"array({first_ids})")[F.col(_SLICE)] + F.col(_PLACE)
    return rows.withColumn(name, new_id).drop(_SLICE, _PLACE)


def sort_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort by ``order`` and add the 1-based row number ``sort_no``."""
    return assign_ids(df, "sort_no", order)


def sort_by_enum(
    df: DataFrame, column: str, levels: Sequence[str], then: Order
) -> DataFrame:
    """Sort by descending position in ``levels``, unlisted values last; ``then`` breaks ties."""
    rank = F.coalesce(F.array_position(F.lit(list(levels)), F.col(column)), F.lit(0))
    return sort_rows(df, [rank.desc(), *then])


def _sort_by_range(df: DataFrame, order: Order) -> DataFrame:
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Order, slice_by: Column | None
) -> DataFrame:
    """Add a slice ID and pack the keys into a struct so that joins on them are null-safe."""
    if slice_by is None:
        sliced = with_slices(df, _SLICE, [*keys, *order])
    else:
        # A nullable slice ID makes Spark add a filter on one side of the join, which prevents
        # the two sides from reusing the same shuffle exchange.
        sliced = df.withColumn(_SLICE, F.coalesce(slice_by, F.lit(0)))
    return sliced.withColumn(_KEY, F.struct(*keys)).drop(*keys)


def _join_slice_summaries(sliced: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each row to its slice summary and unpack the key struct."""
    return sliced.join(summaries, [_SLICE, _KEY]).select("*", f"{_KEY}.*")


def _build_window_specs(order: Order) -> tuple[WindowSpec, WindowSpec]:
    """Return two window specs: one over a slice's rows and one over a key's slices."""
    slice_window = Window.partitionBy(_SLICE, _KEY).orderBy(*order)
    return slice_window, Window.partitionBy(_KEY).orderBy(_SLICE)


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _prefix_aggregate(
    aggregate: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> RunningAggregate:
    return RunningAggregate(
        lambda window: aggregate(value).over(_cumulative_frame(window, frame_end)),
        aggregate(value),
        lambda summary, window: aggregate(summary).over(_cumulative_frame(window, -1)),
        combine,
    )
