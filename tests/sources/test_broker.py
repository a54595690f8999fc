"""Test broker reads and writes. The broker address and credentials are dummy values."""

import json
import pickle
from dataclasses import asdict, replace
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from millrace.cli import main
from millrace.plans.sensors.heating import BILLS_TOPIC
from millrace.plans.sensors.readings import INDOOR, OUTDOOR
from millrace.plans.topics.upkeep import secure_broker_round_trip, start_topic_copy
from millrace.sources.broker import Broker
from millrace.sources.topics import RECORD_SCHEMA, scan_topics
from millrace.streaming.sinks import broker_sink
from tests.building import assign_offsets, reading, make_record
from tests.comparing import assert_same_rows

SECURE_BROKER = Broker(
    "broker.invalid:9093", True, "trust.jks", "store-word", "user", 'pass"word'
)


def test_read_options_use_read_committed_isolation():
    options = Broker("broker.invalid:9092").read_options(["a", "b"])
    assert options["kafka.isolation.level"] == "read_committed"
    assert options["kafka.security.protocol"] == "PLAINTEXT"
    assert options["subscribe"] == "a,b"


def test_single_partition_read_uses_assign_instead_of_subscribe():
    options = SECURE_BROKER.read_options(["a"], partition=0)
    assert options["assign"] == '{"a": [0]}' and "subscribe" not in options


def test_starting_offsets_use_stored_offsets_and_default_to_earliest():
    stored_offsets = {("a", 2): 70, ("a", 0): 5}
    options = SECURE_BROKER.read_options(["a"], starts=stored_offsets)
    assert json.loads(options["startingOffsets"]) == {"a": {"0": 5, "1": -2, "2": 70}}
    options = replace(SECURE_BROKER, partitions={"a": 4}).read_options(
        ["a"], starts=stored_offsets
    )
    assert json.loads(options["startingOffsets"])["a"]["3"] == -2


def test_credentials_are_escaped_and_passwords_are_hidden_from_repr():
    options = SECURE_BROKER.write_options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="user" password="pass\\"word";'
    )
    assert "word" not in repr(SECURE_BROKER)


def test_round_trip_rejects_unencrypted_connection(table):
    with pytest.raises(ValueError, match="encrypted"):
        secure_broker_round_trip(
            table(RECORD_SCHEMA), Broker("broker.invalid:9092"), ["t"]
        )


@pytest.fixture
def stand_in(spark, tmp_path_factory, monkeypatch):
    """Replace the Kafka connector with a file-backed fake."""
    broker_dir = tmp_path_factory.mktemp("broker")

    class FileReaderWriter(DataSourceReader, DataSourceStreamWriter, DataSourceWriter):
        def write(self, rows):
            records = [
                (row.key, row.value, row.topic, row.partition, 0, None) for row in rows
            ]
            (broker_dir / uuid4().hex).write_bytes(pickle.dumps(records))
            return WriterCommitMessage()

        def commit(self, *args):
            pass

        def read(self, partition):
            for file in broker_dir.iterdir():
                yield from pickle.loads(file.read_bytes())

    class FileStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            rows = list(FileReaderWriter().read(None))
            return iter(rows[start["read"] :]), {"read": len(rows)}

    class Connector(DataSource):
        def schema(self):
            metadata_schema = (
                "topic string, partition int, offset long, timestamp timestamp"
            )
            return f"key string, value string, {metadata_schema}"

        def reader(self, schema, overwrite=False):
            assert self.options["kafka.security.protocol"] == "SASL_SSL"
            return FileReaderWriter()

        writer = streamWriter = reader

        def simpleStreamReader(self, schema):
            return FileStreamReader()

    spark.dataSource.register(Connector)
    monkeypatch.setattr("millrace.sources.broker.FORMAT", Connector.name())


def test_round_trip_returns_sent_records(table, stand_in):
    records = assign_offsets(
        [
            make_record("t", "é", "k", 2),
            make_record("t", None),
            make_record("other", "x"),
        ]
    )
    received = secure_broker_round_trip(
        table(RECORD_SCHEMA, *records), SECURE_BROKER, ["t"]
    )
    assert_same_rows(received.select("msg_key", "msg_body"), [("k", "é"), (None, None)])


def test_streaming_records_round_trip_through_broker(
    spark, inbox, stand_in, tmp_path, output
):
    inbox.send(make_record("t", "é", "k", partition=2))
    broker_sink(
        inbox.run.records(), inbox.run, SECURE_BROKER, keep_partitions=True
    ).awaitTermination()
    config_path = tmp_path / "broker.json"
    config_path.write_text(json.dumps(asdict(SECURE_BROKER)))
    path_args = [
        "--broker",
        str(config_path),
        "--output",
        output,
        "--state",
        f"{output}-state",
    ]
    main(["stream", "topic_copy", *path_args, "--set", "topic=t"])
    received = scan_topics(spark, output).drop("offset_no", "record_ts")
    assert_same_rows(received, [("t", 2, "k", "é")])


def test_topic_copy_to_broker_preserves_keys_and_resumes(spark, inbox, stand_in):
    for key in ("first", "second"):
        inbox.send(make_record("t", "body", key))
        start_topic_copy(replace(inbox.run, broker=SECURE_BROKER), "t").finish()
    assert_same_rows(
        scan_topics(spark, SECURE_BROKER, ["t"]).select("msg_key"),
        [("first",), ("second",)],
    )


def test_publishes_bills_but_not_rejects_to_broker(spark, inbox, stand_in, tmp_path):
    readings = [
        reading(ms, topic=topic) for ms in (0, 5_000) for topic in (INDOOR, OUTDOOR)
    ]
    inbox.send(*readings, make_record(INDOOR, "junk"))
    config_path = tmp_path / "broker.json"
    run = inbox.run
    config_path.write_text(json.dumps(asdict(SECURE_BROKER)))
    path_args = ["--source", run.source, "--output", run.output, "--state", run.state]
    main(["stream", "heating_bills", *path_args, "--to-broker", str(config_path)])
    received = scan_topics(spark, SECURE_BROKER, [BILLS_TOPIC])
    assert_same_rows(received.select("topic", "msg_key"), [(BILLS_TOPIC, "s")])
