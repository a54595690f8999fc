"""Lookups and time-band joins that hold up under hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import floor_div, shift_epoch_ms
from millrace.operators.ordered import running_max, with_running_columns
from millrace.operators.windows import EVENT_TIME

BROADCAST_LIMIT_BYTES = 64 << 20

# interval_summary works on stretches of this many times its distance, so that only a small share
# of the rows lies near enough to an edge to be needed in two of them.
_STRETCH = 32


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure ``df`` and mark it for broadcast if it is within the limit; else leave it alone."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= limit_bytes else df


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Attach the columns of ``table``, which has one row per key, to ``rows``.

    A null key matches nothing. Adaptive execution splits a hot key of ``rows`` over many tasks,
    but only if both sides are shuffled for the join itself. Comparing the keys null-safely ensures
    that, even when a side comes straight out of an aggregation by the same keys.
    """
    renamed = {key: f"_table_{key}" for key in keys}
    entries = table.dropna(subset=list(keys)).withColumnsRenamed(renamed)
    same_key = reduce(
        and_, [F.col(key).eqNullSafe(F.col(other)) for key, other in renamed.items()]
    )
    return rows.join(entries, same_key, how).drop(*renamed.values())


def key_lookup(
    rows: DataFrame, table: DataFrame, *keys: str, flag: str = "found"
) -> DataFrame:
    """:func:`lookup` that also reports, in the column ``flag``, whether each key was found."""
    matched = lookup(rows, table.withColumn(flag, F.lit(True)), *keys)
    return matched.withColumn(flag, F.col(flag).isNotNull())


def resolve_reference(
    rows: DataFrame, parents: DataFrame, key: str, flag: str
) -> DataFrame:
    """Attach each row's parent and set ``flag`` unless its key dangles. A null key passes."""
    matched = key_lookup(rows, parents, key, flag=flag)
    return matched.withColumn(flag, F.col(flag) | F.col(key).isNull())


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add ``name``: each parent's children as an array of structs, ascending by ``order``.

    The array is part of the parent's row, so this suits relations with few children per parent.
    """
    child = F.struct(*[column for column in children.columns if column != key])
    ranked = F.struct(F.struct(*order).alias("rank"), child.alias("child"))
    lists = children.groupBy(key).agg(
        F.sort_array(F.collect_list(ranked))["child"].alias(name)
    )
    return lookup(parents, lists, key).withColumn(name, F.coalesce(name, F.array()))


def as_of_lookup(
    rows: DataFrame,
    updates: DataFrame,
    key: str,
    time: str,
    ties: Sequence[str],
    table: DataFrame,
) -> DataFrame:
    """Attach the values of ``table`` as they stood at each row's ``time``.

    ``updates`` have the table's columns, a ``time`` and ``ties`` that order equal times. A row gets
    its key's last update at or before its own time, nulls included, or else the table's entry. Rows
    and updates are merged by one sliced scan, so no pairs are formed and a hot key is split.
    """
    values = [name for name in table.columns if name != key]
    changes = updates.select(key, time, F.struct(time, *ties, *values).alias("_update"))
    asking = rows.withColumn("_turn", F.xxhash64(*rows.columns))
    merged = asking.unionByName(changes, allowMissingColumns=True)
    # Updates have no turn and so come first; the turn also lets equal times fall in several slices.
    seen = with_running_columns(
        merged, [key], [time, "_turn"], {"_last": running_max(F.col("_update"))}
    )
    found = lookup(seen.filter(F.col("_turn").isNotNull()), table, key)
    last = F.col("_last")
    current = [
        F.when(last.isNull(), F.col(name)).otherwise(last[name]) for name in values
    ]
    return found.select(
        *rows.columns, *[value.alias(name) for value, name in zip(current, values)]
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    within_ms: int,
    event_time_slack_ms: int = 0,
) -> DataFrame:
    """Pair the rows of equal keys whose times, in epoch ms, are at most ``within_ms`` apart.

    A time bucket is part of the join key, so a row meets its neighbours in time and not all rows
    of its key. Streams must be watermarked, which bounds the join's state. If their event time is
    coarser than the time columns, as after a window, ``event_time_slack_ms`` says by how much.
    """
    width = 2 * within_ms + 1
    shared = [*keys, "_bucket"]
    left = left.withColumn("_bucket", floor_div(F.col(left_time), width))
    right = right.withColumn(
        "_bucket", F.explode(_overlapping_buckets(right_time, within_ms, width))
    )
    renamed = {name: f"_right_{name}" for name in [*shared, EVENT_TIME]}
    conditions = [F.col(name) == F.col(renamed[name]) for name in shared]
    # As a bare comparison, streams would try to read a watermark from this and warn in each batch.
    conditions.append(
        (F.abs(F.col(left_time) - F.col(right_time)) <= within_ms).eqNullSafe(True)
    )
    if left.isStreaming and right.isStreaming:
        reach = F.expr(f"INTERVAL {within_ms + event_time_slack_ms} MILLISECONDS")
        event_time = F.col(EVENT_TIME)
        conditions.append(
            F.col(renamed[EVENT_TIME]).between(event_time - reach, event_time + reach)
        )
    pairs = left.join(right.withColumnsRenamed(renamed), conditions)
    return pairs.drop("_bucket", *renamed.values())


def interval_summary(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    within_ms: int,
) -> DataFrame:
    """The left rows that have right rows of equal keys within ``within_ms``, summarised.

    Adds ``matches``, their number, and ``match_total``, the sum of their ``value``. No pair is
    ever formed: both sides shrink to one row per key and millisecond, and each answer is the
    difference of two running sums within a bounded stretch of time. The sums are decimals, so the
    subtraction loses nothing. ``left`` is read twice.
    """
    width = _STRETCH * (within_ms + 1)
    wanted = left.select(*keys, time, F.lit(True).alias("_wanted"))
    instants = (
        wanted.unionByName(right.select(*keys, time, value), allowMissingColumns=True)
        .groupBy(*keys, time)
        .agg(
            F.max("_wanted").alias("_wanted"),
            F.count(value).alias("_count"),
            F.sum(value).cast("decimal(38,15)").alias("_total"),
        )
        .withColumn("_bucket", F.explode(_overlapping_buckets(time, within_ms, width)))
    )
    stretch = Window.partitionBy("_bucket", *keys).orderBy(time)

    def sum_nearby(column: str) -> Column:
        through, before = (
            F.sum(column).over(stretch.rangeBetween(Window.unboundedPreceding, reach))
            for reach in (within_ms, -within_ms - 1)
        )
        return through - F.coalesce(before, F.lit(0))

    summaries = instants.withColumns(
        {
            "matches": sum_nearby("_count"),
            "match_total": sum_nearby("_total").cast("double"),
        }
    )
    at_home = F.col("_bucket") == floor_div(F.col(time), width)
    matched = summaries.filter(F.col("_wanted") & at_home & (F.col("matches") > 0))
    return lookup(
        left,
        matched.select(*keys, time, "matches", "match_total"),
        *keys,
        time,
        how="inner",
    )


def _overlapping_buckets(time: str, within_ms: int, width: int) -> Column:
    """The one or two buckets of ``width`` that hold a time at most ``within_ms`` away."""
    edges = [
        floor_div(shift_epoch_ms(F.col(time), reach), width)
        for reach in (-within_ms, within_ms)
    ]
    return F.sequence(*edges)
