from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.plans.sensors.ingest import deliver_readings
from millrace.plans.sensors.readings import INDOOR
from millrace.plans.topics.upkeep import start_topic_copy
from millrace.plans.words.counts import TOTALS_TOPIC, start_word_count
from millrace.sources.store import Store
from millrace.sources.topics import scan_topics
from millrace.streaming.run import StreamRun
from millrace.streaming.sinks import KeyedTable, topic_sink
from tests.building import inject_failure, reading, make_record
from tests.comparing import assert_same_rows


def test_aborted_batch_is_not_visible_and_is_reprocessed(spark, inbox):
    inbox.send(make_record("t", "first"))
    inbox.send(make_record("t", "second"), make_record("t", "third"))
    failing_df = inject_failure(inbox.run.records(), F.col("msg_body") == "third")
    with pytest.raises(StreamingQueryException):
        topic_sink(failing_df, inbox.run).finish()
    assert scan_topics(spark, inbox.run.output).count() == 1
    assert_same_rows(
        start_topic_copy(inbox.run, "t").finish(), scan_topics(spark, inbox.run.source)
    )


def test_changelog_consumer_can_start_before_first_record(spark, inbox, tmp_path):
    (tmp_path / "output").mkdir()
    consumer_run = replace(
        StreamRun.once(spark, inbox.run.output), every="100 milliseconds"
    )
    consumer = start_topic_copy(consumer_run, TOTALS_TOPIC)
    try:
        inbox.send(make_record("sentences", "a b"))
        inbox.send(make_record("sentences", "a"))
        start_word_count(inbox.run).finish()
        consumer.queries[0].processAllAvailable()
    finally:
        consumer.stop()
    updates = consumer.read().filter("msg_key = 'a'").orderBy("offset_no").collect()
    assert [row.msg_body[-1] for row in updates] == ["1", "2"]
    assert len({row.partition_no for row in updates}) == 1


def test_keyed_table_skips_compacted_versions(spark, table, output):
    schema = "key string, value int"
    keyed_table = KeyedTable(Store(spark, output), schema, ["key"], span=2)
    upserts = [(0, "a"), (1, "b"), (2, "b"), (2, "replayed"), (3, "c")]
    for version, key in upserts:
        keyed_table.upsert(table(schema, (key, version)), version)
    assert_same_rows(keyed_table.read(), [("a", 0), ("b", 2), ("c", 3)])
    assert not any("version=0" in file for file in keyed_table.read().inputFiles())


def test_batch_is_redelivered_after_callback_failure(inbox):
    inbox.send(reading(1, 25.78), make_record(INDOOR, "not an object"))
    values, failures = [], []

    def raise_error(_records):
        raise RuntimeError("not now")

    def record_failure(failure):
        failures.append(failure.error or failure.records.first().msg_body)

    def collect_values(records):
        values.extend(row.body.value for row in records.collect())

    for on_values in (raise_error, collect_values, collect_values):
        deliver_readings(inbox.run, on_values, record_failure)
    assert values == [25.78]
    assert "not now" in str(failures[0]) and failures[1:] == ["not an object"]


def test_source_failure_invokes_error_callback(inbox):
    failures = []
    deliver_readings(
        replace(inbox.run, source=f"{inbox.folder}/absent"), print, failures.append
    )
    assert "absent" in str(failures[0].error)


def test_stopping_query_does_not_invoke_error_callback(inbox):
    calls = []
    live_run = replace(inbox.run, every="1 second")
    deliver_readings(
        live_run, calls.append, calls.append, on_start=lambda query: query.stop()
    )
    assert not calls
