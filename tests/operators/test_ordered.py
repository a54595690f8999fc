import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.functions.times import floor_div
from millrace.operators.ordered import (
    ROWS_PER_SLICE,
    assign_ids,
    next_value,
    max_before,
    running_min,
    running_sum,
    with_running_columns,
    time_weighted_sum,
    with_slices,
)
from millrace.session import session_defaults
from tests.comparing import assert_same_rows

parametrize_slice_width = pytest.mark.parametrize("width", [None, 1, 7])


@pytest.fixture(autouse=True)
def several_slices(spark):
    """Prevent AQE from coalescing the small test inputs into a single partition."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def series(table):
    """Return a time series with duplicate timestamps, null values, a null key and a hot key."""
    choice = random.Random(2).choice
    keys = ["hot"] * 6 + ["a", "b", None]
    times = range(-20, 40)
    values = [None, 1.5, -2.0]
    rows = [
        (row_id, choice(keys), choice(times), choice(values)) for row_id in range(300)
    ]
    return table("id bigint, key string, time bigint, value double", *rows)


def make_ordered_window():
    return Window.partitionBy("key").orderBy("time", "id")


def make_slice_column(width):
    return width and floor_div(F.col("time"), width)


@parametrize_slice_width
def test_sliced_running_columns_match_window_functions(series, width):
    value = F.col("value")
    sort_key = F.struct("time", "id")
    running_columns = [
        running_sum(value),
        running_min(value),
        max_before(value),
        next_value(sort_key),
    ]
    expected_df = series.select(
        "*",
        F.sum(value).over(make_ordered_window()),
        F.min(value).over(make_ordered_window()),
        F.max(value).over(
            make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead(sort_key).over(make_ordered_window()),
    )
    actual_df = with_running_columns(
        series,
        ["key"],
        ["time", "id"],
        dict(zip("abcd", running_columns)),
        make_slice_column(width),
    )
    assert_same_rows(actual_df, expected_df)


@parametrize_slice_width
def test_sliced_time_weighted_sum_matches_window_functions(series, width):
    series = series.dropna(subset="value")
    time_delta = F.coalesce(
        F.col("time") - F.lag("time").over(make_ordered_window()), F.lit(0)
    )
    expected_df = series.withColumn("amount", F.col("value") * time_delta).select(
        "*",
        F.sum("amount").over(make_ordered_window()),
        F.min("time").over(make_ordered_window()),
    )
    actual_df = time_weighted_sum(
        series, ["key"], "value", "time", ["id"], make_slice_column(width)
    )
    assert_same_rows(actual_df, expected_df)


def test_slices_split_hot_key_evenly(series):
    sizes = (
        with_slices(series, "slice", ["key", "time", "id"])
        .groupBy("slice")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 0.3 * 300


def test_slices_do_not_exceed_row_limit(spark):
    sliced_df = with_slices(spark.range(10 * ROWS_PER_SLICE), "slice", ["id"])
    assert (
        max(size for _, size in sliced_df.groupBy("slice").count().collect())
        == ROWS_PER_SLICE
    )


def test_ids_are_consecutive_in_sort_order(series):
    numbered_df = assign_ids(series, "place", [F.desc("id")], start=2**40)
    assert_same_rows(
        numbered_df.select("id", "place"), [(299 - n, 2**40 + n) for n in range(300)]
    )


def test_unordered_ids_are_consecutive_across_empty_partitions(series):
    numbered_df = assign_ids(series.repartition(9, "key"), "place")
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 301))
    assert assign_ids(series.limit(0), "place", ["id"]).isEmpty()
