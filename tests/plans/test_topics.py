import json
from decimal import Decimal

from pyspark.sql import functions as F

from millrace.operators.changes import CapturedTable
from millrace.plans.topics.change_capture import CHANGES_TOPIC, start_change_capture
from millrace.plans.topics.customers import publish_by_key
from millrace.plans.topics.files import LINES_TOPIC, start_file_sink, start_file_source
from millrace.plans.topics.producers import start_delivery_counts
from millrace.plans.topics.profiles import (
    approx_distinct_keys,
    approx_hot_keys,
    estimate_distinct_keys,
    estimate_hot_keys,
    start_key_counts,
)
from millrace.plans.topics.replica import start_replica
from millrace.plans.topics.upkeep import start_repartition
from millrace.sources.topics import (
    QUARANTINE,
    RECORD_SCHEMA,
    scan_partition,
    scan_topics,
)
from millrace.streaming.run import StreamRun
from tests.building import change, assign_offsets, from_epoch_ms, make_record
from tests.comparing import assert_same_rows


def test_file_lines_round_trip_through_topic(spark, inbox):
    sink_run = StreamRun.once(spark, inbox.run.output)
    for name, text in {"a.txt": "foo\r\n\nbär\n", "b.txt": 'a "quote"'}.items():
        (inbox.folder / name).write_bytes(text.encode())
        records = start_file_source(inbox.run, "desk").finish()
        lines = start_file_sink(sink_run).finish()
    assert_same_rows(lines, [("foo",), ("",), ("bär",), ('a "quote"',)])
    assert json.loads(records.first().msg_body)["payload"]["data_source"] == "desk"


def test_record_without_envelope_is_quarantined_intact(spark, inbox):
    inbox.send(make_record(LINES_TOPIC, "two\nlines"))
    assert start_file_sink(inbox.run).finish().isEmpty()
    (line,) = spark.read.text(inbox.run.output).collect()
    assert (line.topic, json.loads(line.value)["msg_body"]) == (
        QUARANTINE,
        "two\nlines",
    )


def test_replayed_stale_changes_do_not_undo_updates_or_deletes(spark, inbox):
    older = [change("c", {"id": 1, "title": "old"}, 1), change("c", {"id": 2}, 2)]
    newer = [change("u", {"id": 1, "title": "new"}, 3), change("d", {"id": 2}, 4), None]
    non_dml = [{"payload": {"ddl": "DROP TABLE t", "source": {"db": "blog"}}}, "{"]
    for bodies in (
        older + newer,
        older + non_dml + [change("c", {"id": 3}, 5, db="scratch")],
    ):
        inbox.send(*[make_record(CHANGES_TOPIC, body) for body in bodies])
        replica_df = start_change_capture(inbox.run).finish()
        assert_same_rows(replica_df.select("row_id", "title"), [(1, "new")])
        inbox.lose_last_commit()
    events = spark.read.parquet(f"{inbox.run.output}/events").filter("kind != 'change'")
    expected = [("schema", "DROP TABLE t", None), ("undecodable", None, "{")]
    assert_same_rows(events.select("kind", "ddl", "raw_body"), expected)


def test_replica_uses_per_table_primary_key_and_schema(spark, inbox):
    tables = {
        "stock": CapturedTable(
            ["shop", "item"], "shop string, item int, cost decimal(4,2)"
        ),
        "shops": CapturedTable(["shop"], "shop string, tags array<string>"),
    }
    older = [
        change("r", {"shop": "a", "item": 1, "cost": 1.5}, 1, table="stock"),
        change("c", {"shop": "a", "item": 2, "cost": 2.5}, 2, table="stock"),
        change("c", {"shop": "a", "tags": ["x", None]}, 3, table="shops"),
    ]
    newer = [
        change("u", {"shop": "a", "item": 1, "cost": 9.99}, 4, table="stock"),
        change("d", {"shop": "a", "item": 2}, 5, table="stock"),
        change("c", {"shop": "elsewhere"}, 6, table="shops", db="scratch"),
        None,
    ]
    invalid = [
        change("u", {"shop": "a", "item": 1, "cost": "free"}, 7, table="stock"),
        change("c", {"shop": "a"}, 8, table="stock"),
        change("c", {"id": 1}, 9, table="undeclared"),
        "{",
    ]
    for bodies in (newer, invalid + older):
        inbox.send(*[make_record(CHANGES_TOPIC, body) for body in bodies])
        replica_df = start_replica(inbox.run, tables, ["blog"]).finish()
        inbox.lose_last_commit()
    expected = [
        ("stock", "a", 1, Decimal("9.99"), None),
        ("shops", "a", None, None, ["x", None]),
    ]
    assert_same_rows(replica_df, expected)
    rejects = scan_topics(spark, f"{inbox.run.output}/rejects", [QUARANTINE])
    assert sorted(row.offset_no for row in rejects.collect()) == [4, 5, 6, 7]


def test_repartitioned_offsets_stay_contiguous_after_crash(spark, inbox):
    inbox.send(
        make_record("t", "2nd", "abc", at=2),
        make_record("t", "1st", "abc", 1),
        make_record("t", "bare"),
    )
    start_repartition(inbox.run, "t").finish()
    inbox.lose_last_commit()
    inbox.send(
        make_record("t", None, "abc", 5, at=3), make_record("t", "other", "21", at=3)
    )
    repartitioned_df = start_repartition(inbox.run, "t").finish()
    expected = [(3, 0, "1st"), (3, 1, "2nd"), (3, 2, None), (0, 0, "other")]
    assert_same_rows(
        repartitioned_df.select("partition_no", "offset_no", "msg_body"), expected
    )
    assert scan_topics(spark, inbox.run.output, [QUARANTINE]).first().msg_body == "bare"


def test_all_counts_are_reported_after_each_batch(inbox):
    reports = []
    inbox.send(make_record("t", None, "a"), make_record("t", None))
    inbox.send(make_record("t", None, "a"))
    start_key_counts(
        inbox.run, ["t"], lambda counts: reports.append(counts.collect())
    ).finish()
    assert [{row.msg_key: row.records for row in rows} for rows in reports] == [
        {"a": 1, None: 1},
        {"a": 2, None: 1},
    ]


def test_delivery_counts_accumulate_within_interval_after_restart(inbox):
    for ts_ms, event, partition in [(100, "sent", 1), (900, "failed", 2)]:
        inbox.send(
            make_record(
                "producer-sends", {"event": event, "partition": partition}, at=ts_ms
            )
        )
        report = start_delivery_counts(
            inbox.run, interval_ms=1_000, grace_ms=0
        ).finish()
    assert_same_rows(report, [(None, from_epoch_ms(0), 1, 0, 1, [2])])


def test_publish_preserves_per_key_order_and_quarantines_null_keys(
    spark, table, output
):
    records = [
        make_record("t", "second", "7", at=2),
        make_record("t", "first", "7", 1, at=1),
        make_record("t", "x"),
    ]
    publish_by_key(table(RECORD_SCHEMA, *assign_offsets(records)), output, partitions=4)
    sorted_rows = scan_partition(spark, output, "t", 3).orderBy("offset_no").collect()
    assert [row.msg_body for row in sorted_rows] == ["first", "second"]
    assert scan_topics(spark, output, [QUARANTINE]).first().msg_body == "x"


def test_key_estimates_are_within_error_bounds(spark, data_dir, sql):
    from_clause = "FROM {{both_logs}} WHERE msg_key IS NOT NULL"
    exact = sql(f"""
        SELECT (topic, record_ts::DATE, count(*)), count(DISTINCT msg_key) {from_clause}
        GROUP BY topic, ROLLUP (record_ts::DATE)
    """)
    estimates = {
        row[:3]: row[3] for row in approx_distinct_keys(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count) for group, count in exact
    )

    key_rows = sql(
        f"SELECT topic, msg_key, count(*) OVER (PARTITION BY topic) {from_clause}"
    )
    hot_keys = {
        row[:3]: row.estimated_records
        for row in approx_hot_keys(spark, data_dir).collect()
    }
    for key in set(key_rows):
        frequency = key_rows.count(key) / key[2]
        assert frequency >= 0.01 if key in hot_keys else frequency < 0.02
    assert all(
        abs(key_rows.count(key) - hot_keys[key]) <= 0.005 * key[2] for key in hot_keys
    )


def test_key_estimates_stay_accurate_beyond_sketch_capacity(spark):
    id_col = F.col("id")
    key = F.when(id_col % 50 == 0, "two percent").when(
        id_col % 101 == 1, "under one percent"
    )
    records = spark.range(300_000).select(
        F.lit("t").alias("topic"),
        F.lit(from_epoch_ms(0)).alias("record_ts"),
        key.otherwise(id_col.cast("string")).alias("msg_key"),
    )
    (hot_key,) = estimate_hot_keys(records).collect()
    assert (
        hot_key.msg_key == "two percent"
        and abs(hot_key.estimated_records - 6_000) <= 1_500
    )
    (estimate,) = {
        row.distinct_keys
        for df in (records.coalesce(1), records.union(records))
        for row in estimate_distinct_keys(df).collect()
    }
    assert abs(estimate / records.distinct().count() - 1) < 0.05
