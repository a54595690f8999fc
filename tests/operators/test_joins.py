import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.joins import (
    broadcast_if_small,
    interval_join,
    interval_summary,
    key_lookup,
    lookup,
    resolve_reference,
)
from millrace.operators.windows import with_watermark
from millrace.session import session_defaults
from millrace.streaming.sinks import table_sink
from tests.brute_force import group_by_key
from tests.building import make_record
from tests.comparing import assert_same_rows, get_final_plan


def generate_timestamped_rows(seed: int) -> list[tuple]:
    choice = random.Random(seed).choice
    return [
        (n, choice("aab"), choice(range(-400, 400)), choice(range(99)) / 7)
        for n in range(200)
    ]


def brute_force_interval_join(within: int) -> list[tuple[tuple, tuple]]:
    pairs = [
        (left, right)
        for left in generate_timestamped_rows(1)
        for right in generate_timestamped_rows(2)
    ]
    return [(a, b) for a, b in pairs if a[1] == b[1] and abs(a[2] - b[2]) <= within]


@pytest.mark.parametrize("within", [0, 5])
def test_interval_join_returns_each_matching_pair_once(table, within):
    left_df = table(
        "left int, key string, left_ms bigint, a double", *generate_timestamped_rows(1)
    )
    right_df = table(
        "right int, key string, right_ms bigint, b double",
        *generate_timestamped_rows(2),
    )
    joined_df = interval_join(left_df, right_df, ["key"], "left_ms", "right_ms", within)
    assert_same_rows(
        joined_df.select("left", "right"),
        [(a[0], b[0]) for a, b in brute_force_interval_join(within)],
    )


@pytest.mark.parametrize("within", [0, 5])
def test_interval_summary_matches_brute_force(table, within):
    schema = "id int, key string, ms bigint, value double"
    left_df = table(schema, *generate_timestamped_rows(1))
    right_df = table(schema, *generate_timestamped_rows(2))
    summary_df = interval_summary(left_df, right_df, ["key"], "ms", "value", within)
    matches = group_by_key((a, b[3]) for a, b in brute_force_interval_join(within))
    assert_same_rows(
        summary_df,
        [(*row, len(values), sum(values)) for row, values in matches.items()],
    )


def test_streaming_interval_join_restores_state_after_restart(inbox):
    def run_query():
        streams = [
            inbox.run.records(topic).select(
                "msg_key", F.unix_millis("record_ts").alias(topic)
            )
            for topic in ("left", "right")
        ]
        left_df, right_df = (with_watermark(df, df.columns[1]) for df in streams)
        joined_df = interval_join(left_df, right_df, ["msg_key"], "left", "right", 5)
        return table_sink(joined_df.select("left", "right"), inbox.run).finish()

    inbox.send(
        make_record("left", None, "k", at=100), make_record("right", None, "k", at=94)
    )
    assert run_query().isEmpty()
    inbox.send(
        make_record("right", None, "k", at=105),
        make_record("right", None, "other", at=100),
    )
    assert_same_rows(run_query(), [(100, 105)])


def test_null_key_is_unmatched_but_is_a_valid_reference(table):
    df = table("key int", (1,), (0,), (None,))
    parents_df = table("key int, name string", (1, "one"), (None, "none"))
    expected = [(1, "one", True), (0, None, False)]
    assert_same_rows(
        key_lookup(df, parents_df, "key"), [*expected, (None, None, False)]
    )
    assert_same_rows(
        resolve_reference(df, parents_df, "key", "ok"), [*expected, (None, None, True)]
    )


def test_table_is_broadcast_only_within_size_limit(spark):
    df = spark.range(100)
    names_df = spark.range(50).withColumn("name", F.lit("x" * 100))
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_final_plan(
            lookup(df, broadcast_if_small(names_df), "id")
        )
        assert "Broadcast" not in get_final_plan(
            lookup(df, broadcast_if_small(names_df, 1_000), "id")
        )


def test_lookup_against_aggregate_uses_skew_join(spark):
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("key")
    df = spark.range(0, 50_000, numPartitions=4).select("id", skewed_key)
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_defaults(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), "key")
        )
