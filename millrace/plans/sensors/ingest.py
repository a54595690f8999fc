"""Streaming jobs that ingest, filter, deduplicate and deliver raw temperature records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.codecs import json_decode, with_parsed_body
from millrace.operators.rows import range_filter
from millrace.plans.sensors.readings import (
    DEFAULTS,
    INDOOR,
    MEASUREMENT_SCHEMA,
    OUTDOOR,
    READING_SCHEMA,
    SensorSettings,
    decode_readings,
    create_replay_run,
)
from millrace.sources.store import Store
from millrace.sources.tables import TEMPERATURE_LOG, table_path
from millrace.sources.topics import (
    RECORD_ID_COLUMNS,
    POSITION_COLUMNS,
    SENDING_ORDER,
    scan_partition,
    with_source,
)
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import Failure, callback_sink, results_sink, table_sink
from millrace.streaming.state import deduplicate_stream

VALID_TOPIC = "valid-temperature"


def start_ingest(run: StreamRun) -> StreamJob:
    """Ingest both temperature topics into a typed table.

    The output is partitioned by ``status``: ``stored`` for rows that match the reading schema, and
    ``quarantined`` for the rest, with their raw body. Both partitions commit atomically.
    """
    decoded = json_decode(run.records(INDOOR, OUTDOOR), READING_SCHEMA)
    rows = decoded.select(
        *RECORD_ID_COLUMNS,
        "record_ts",
        "msg_key",
        F.when(F.col("decoded"), "stored").otherwise("quarantined").alias("status"),
        F.col("id").alias("reading_id"),
        F.col("sensorId").alias("sensor_id"),
        "value",
        F.col("timestamp").alias("ts_ms"),
        "raw_body",
    )
    return table_sink(rows, run, "status")


def start_plausibility_filter(
    run: StreamRun, settings: SensorSettings = DEFAULTS
) -> StreamJob:
    """Merge indoor and outdoor records with in-range values into one topic.

    Keys and bodies are unchanged. Records get new log positions, with the originals in ``source``.
    """
    records = with_source(run.records(INDOOR, OUTDOOR))
    parsed = with_parsed_body(records, MEASUREMENT_SCHEMA)
    in_range = range_filter(parsed, "body.value", settings.low, settings.high)
    merged = in_range.withColumn("topic", F.lit(VALID_TOPIC))
    return results_sink(merged.select(*records.columns), run, order=SENDING_ORDER)


def start_dedupe(run: StreamRun, settings: SensorSettings = DEFAULTS) -> StreamJob:
    """Deduplicate readings by topic, key and body.

    Duplicates from producer retries can arrive arbitrarily far apart, so the job keeps a digest of
    every reading in state indefinitely.
    """
    readings = decode_readings(
        run.records(), settings, "msg_key", "msg_body", "record_ts"
    )
    keys = ["topic", "msg_key", "msg_body"]
    deduplicated = deduplicate_stream(
        readings.select(*keys, *POSITION_COLUMNS, "record_ts"), keys
    )
    return results_sink(with_source(deduplicated), run, order=SENDING_ORDER)


def deliver_readings(
    run: StreamRun,
    on_values: Callable[[DataFrame], None],
    on_error: Callable[[Failure], None],
    on_start: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Deliver each indoor record to a callback at least once, until the stream ends or is stopped.

    Records whose body is a JSON object go to ``on_values``, parsed into the ``body`` struct.
    See :func:`millrace.streaming.sinks.callback_sink` for the other callbacks.
    """

    def read_indoor_records() -> DataFrame:
        parsed = with_parsed_body(run.records(INDOOR), READING_SCHEMA)
        return parsed.withColumnRenamed("is_object", "usable").drop("decoded")

    callback_sink(read_indoor_records, run, on_values, on_error, on_start)


def reading_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested temperature record, either typed or quarantined with its raw body."""
    return start_ingest(create_replay_run(spark, data_dir)).finish()


def valid_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-range indoor and outdoor records with their source topic, partition and offset."""
    merged = start_plausibility_filter(create_replay_run(spark, data_dir)).finish()
    source_topic = F.col("source.topic").alias("source_topic")
    position_cols = "source.partition_no", "source.offset_no"
    return merged.select(source_topic, *position_cols, "msg_key", "msg_body")


def reading_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings, each with the partition and offset of one occurrence."""
    deduplicated = start_dedupe(create_replay_run(spark, data_dir)).finish()
    return deduplicated.select(
        "topic", "msg_key", "msg_body", "source.partition_no", "source.offset_no"
    )


def reading_callback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offsets delivered to the value and error callbacks per indoor partition."""
    run = create_replay_run(spark, data_dir)
    ack_store = Store(spark, run.output)

    def acknowledge(records: DataFrame, delivered: bool = True) -> None:
        ack_store.write(
            records.select(*POSITION_COLUMNS, F.lit(delivered).alias("delivered"))
        )

    def on_error(failure: Failure) -> None:
        if failure.error:
            raise failure.error
        acknowledge(failure.records, delivered=False)

    deliver_readings(run, acknowledge, on_error)
    acks = ack_store.read_all(
        "partition_no bigint, offset_no bigint, delivered boolean"
    )
    return (
        acks.select(*POSITION_COLUMNS, "delivered")
        .distinct()
        .groupBy("partition_no")
        .agg(
            F.count_if("delivered").alias("delivered"),
            F.count_if(~F.col("delivered")).alias("failed"),
            (F.max("offset_no") + 1).alias("next_offset"),
        )
    )


def reading_partition_scan(
    spark: SparkSession, data_dir: str, topic: str = INDOOR, partition: int = 0
) -> DataFrame:
    """Return one partition's records with the sensor ID and value parsed from each body."""
    records = scan_partition(
        spark, table_path(data_dir, TEMPERATURE_LOG), topic, partition
    )
    return with_parsed_body(records, "sensorId string, value double").select(
        "offset_no",
        "record_ts",
        "msg_key",
        "msg_body",
        F.col("body.sensorId").alias("sensor_id"),
        F.col("body.value").alias("value"),
    )
