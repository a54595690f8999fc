"""Log maintenance: copying, repartitioning and compacting topics, and assigning record IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.operators.logs import compact
from millrace.operators.ordered import assign_ids, running_count, with_running_columns
from millrace.operators.routing import route_by_key_hash, to_target_partitions
from millrace.scratch import new_scratch_path
from millrace.sources.broker import Broker
from millrace.sources.store import Store
from millrace.sources.tables import TEMPERATURE_LOG, TOPIC_LOG, read_table, read_topics
from millrace.sources.topics import (
    ARRIVAL_ORDER,
    RECORD_ID_COLUMNS,
    PARTITION_KEY,
    RECORD_SCHEMA,
    SENDING_ORDER,
    SOURCE_SCHEMA,
    filter_topics,
    send_to_broker,
    scan_topics,
    with_source,
)
from millrace.streaming.carry import KeyedState, StepResult, Tables, carry_sink
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import topic_sink


def start_topic_copy(run: StreamRun, topic: str = "sentences") -> StreamJob:
    """Copy a topic unchanged to the output log. Subsequent runs copy only new records."""
    return topic_sink(run.records(topic), run)


def start_repartition(
    run: StreamRun, topic: str = "product-prices", partitions: int = 4
) -> StreamJob:
    """Repartition a topic by key so that consumers can read each key's updates in order.

    Each key is hashed to the partition a producer client would choose. Offsets start at 0 in each
    partition and increase in arrival order across batches and restarts. ``source`` holds each
    record's original position. Records without a key are quarantined.
    """

    def assign_offsets(records: DataFrame, state: Tables) -> StepResult:
        ranked = with_running_columns(
            records, PARTITION_KEY, SENDING_ORDER, {"rank": running_count()}
        )
        offset = F.coalesce("last_offset", F.lit(-1)) + F.col("rank")
        with_offsets = lookup(ranked, state["ends"], *PARTITION_KEY).withColumn(
            "offset_no", offset
        )
        with_offsets = with_offsets.select(*records.columns)
        last_offsets = with_offsets.groupBy(*PARTITION_KEY).agg(
            F.max("offset_no").alias("last_offset")
        )
        return StepResult(with_offsets, {"ends": last_offsets}, shared=[with_offsets])

    routed = route_by_key_hash(with_source(run.records(topic)), "msg_key", partitions)
    job = carry_sink(
        to_target_partitions(routed),
        run,
        assign_offsets,
        f"{RECORD_SCHEMA}, {SOURCE_SCHEMA}",
        {
            "ends": KeyedState(
                "topic string, partition_no bigint, last_offset bigint", PARTITION_KEY
            )
        },
        output=OutputLog(run, keep_places=True),
    )
    return job.viewed(lambda output: filter_topics(output, topic))


def secure_broker_round_trip(
    records: DataFrame, broker: Broker, topics: Sequence[str]
) -> DataFrame:
    """Send the records in ``topics`` to a live broker and read back the committed records.

    Nothing is sent unless the connection is both encrypted and authenticated.
    """
    if not (broker.encrypted and broker.username):
        raise ValueError("A secure exchange needs an encrypted connection and a login.")
    send_to_broker(filter_topics(records, *topics), broker)
    return scan_topics(records.sparkSession, broker, topics)


def write_compacted(records: DataFrame, output: str) -> DataFrame:
    """Write the latest record per key and partition at its original offset, dropping tombstones."""
    return Store(records.sparkSession, output).replace(compact(records), "topic")


def topic_copy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the sentences topic and return the records read back from the copy."""
    return (
        start_topic_copy(StreamRun.over_table(spark, data_dir, TOPIC_LOG))
        .finish()
        .drop("topic")
    )


def topic_compaction(
    spark: SparkSession,
    data_dir: str,
    topic: str = "product-prices",
    output: str | None = None,
) -> DataFrame:
    """Compact a keyed topic and return the latest value of each non-deleted key per partition."""
    records = read_topics(spark, data_dir, TOPIC_LOG, topic)
    compacted = write_compacted(records, output or new_scratch_path(spark))
    return compacted.select(
        "partition_no", "msg_key", "offset_no", "record_ts", "msg_body"
    )


def record_numbering(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Assign a consecutive ``record_id`` to every temperature record in arrival order."""
    records = read_table(spark, data_dir, TEMPERATURE_LOG).select(*ARRIVAL_ORDER)
    return assign_ids(records, "record_id", ARRIVAL_ORDER, start).select(
        *RECORD_ID_COLUMNS, "record_id"
    )
