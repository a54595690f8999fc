"""Jobs that publish, relay and consume readings with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.codecs import with_parsed_body
from millrace.operators.routing import (
    TARGET_PARTITION_COLUMN,
    route_by_ordinal,
    route_hot_keys,
    to_target_partitions,
    with_target_partition,
)
from millrace.operators.rows import rekey
from millrace.plans.sensors.readings import (
    IDENTITY_SCHEMA,
    INDOOR,
    read_records,
    create_replay_run,
)
from millrace.scratch import new_scratch_path
from millrace.sources.tables import get_code_list, read_table
from millrace.sources.topics import (
    POSITION_COLUMNS,
    SENDING_ORDER,
    atomic_publish,
    filter_topics,
    topic_or_quarantine,
    with_source,
)
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import table_sink, topic_sink

RELAYED_TOPIC = "temperature-by-id"
PARTITIONS = 12
HOT_SENSORS = 2


def publish_by_reading_id(
    records: DataFrame,
    code_lists: DataFrame,
    log_path: str,
    batch_no: int,
    num_partitions: int = PARTITIONS,
    num_hot_sensors: int = HOT_SENSORS,
) -> DataFrame:
    """Atomically publish records that have a reading ID and a sensor ID, keyed by reading ID.

    The first ``num_hot_sensors`` in the ``hot_sensor`` code list each get three dedicated
    partitions, so they do not delay other sensors. Retries with the same ``batch_no`` are
    idempotent.
    """
    records = with_source(records)
    parsed = rekey(with_parsed_body(records, IDENTITY_SCHEMA), F.col("body.id"))
    with_ids = parsed.select(
        *records.columns, F.col("body.sensorId").alias("sensor_id")
    )
    routed = route_hot_keys(
        with_ids.dropna(subset=["msg_key", "sensor_id"]),
        "msg_key",
        "sensor_id",
        get_code_list(code_lists, "hot_sensor"),
        get_code_list(code_lists, "known_sensor"),
        num_partitions,
        num_hot_sensors,
    )
    return atomic_publish(to_target_partitions(routed), log_path, batch_no=batch_no)


def publish_by_sensor(
    records: DataFrame,
    code_lists: DataFrame,
    log_path: str,
    num_partitions: int = PARTITIONS,
) -> DataFrame:
    """Republish topics co-partitioned by sensor, using the ``known_sensor`` code list.

    Unknown sensors go to partition 0, and records with a null key are quarantined.
    """
    sensors = get_code_list(code_lists, "known_sensor")
    routed = route_by_ordinal(
        with_source(records), "msg_key", sensors, num_partitions, unknown=0
    )
    return atomic_publish(to_target_partitions(routed), log_path, SENDING_ORDER)


def start_relay(
    run: StreamRun, source: str = INDOOR, target: str = RELAYED_TOPIC
) -> StreamJob:
    """Copy one topic to another, rekeying records by reading ID and leaving bodies unchanged.

    Bodies that are not JSON objects are quarantined. Output and progress commit atomically, so an
    aborted batch is never visible to consumers and is reprocessed.
    """
    records = run.records(source)
    is_valid = F.col("is_object")
    new_key = F.when(is_valid, F.col("body.id")).otherwise(F.col("msg_key"))
    rekeyed = rekey(with_parsed_body(records, "id string"), new_key)
    routed = rekeyed.withColumn("topic", topic_or_quarantine(is_valid, target))
    job = topic_sink(routed.select(*records.columns), run)
    return job.viewed(lambda output: filter_topics(output, target))


def start_consumer(run: StreamRun, topic: str = RELAYED_TOPIC) -> StreamJob:
    """Write the key, sensor ID and value of every committed record in ``topic`` to a table."""
    received = with_parsed_body(
        run.records(topic), "sensorId string, value double"
    ).select(
        "msg_key",
        F.col("body.sensorId").alias("sensor_id"),
        F.col("body.value").alias("value"),
    )
    return table_sink(received, run)


def readings_publish_atomic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish indoor readings atomically and return each one's new key and partition."""
    published = _publish_indoor_readings(
        spark, data_dir, output or new_scratch_path(spark)
    )
    return with_target_partition(published).select(
        "source.partition_no",
        "source.offset_no",
        F.col("msg_key").alias("new_key"),
        "sensor_id",
        TARGET_PARTITION_COLUMN,
    )


def readings_publish_by_sensor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both topics by sensor and count records per topic, sensor and partition."""
    records = read_records(spark, data_dir)
    code_lists = read_table(spark, data_dir, "code_lists")
    published = publish_by_sensor(
        records, code_lists, output or new_scratch_path(spark)
    )
    routed = with_target_partition(published).dropna(subset=TARGET_PARTITION_COLUMN)
    by_sensor = routed.groupBy(
        "topic", F.col("msg_key").alias("sensor"), TARGET_PARTITION_COLUMN
    )
    return by_sensor.agg(F.count("*").alias("records"))


def reading_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rekeyed indoor records visible to consumers of the relay's output."""
    relayed = start_relay(create_replay_run(spark, data_dir)).finish()
    return relayed.select(
        *POSITION_COLUMNS, F.col("msg_key").alias("new_key"), "msg_body"
    )


def publish_relay_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher, relay and consumer, then aggregate the consumed readings per sensor."""
    log_path = new_scratch_path(spark)
    _publish_indoor_readings(spark, data_dir, log_path)
    relay_run = StreamRun.once(spark, log_path)
    start_relay(relay_run).finish()
    received = start_consumer(StreamRun.once(spark, relay_run.output)).finish()
    return received.groupBy("sensor_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.sum("value").alias("value_sum"),
    )


def _publish_indoor_readings(
    spark: SparkSession, data_dir: str, log_path: str
) -> DataFrame:
    code_lists = read_table(spark, data_dir, "code_lists")
    return publish_by_reading_id(
        read_records(spark, data_dir, INDOOR), code_lists, log_path, batch_no=0
    )
