"""Read and write topic logs: multi-topic record stores backed by Parquet files or Kafka."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources import broker
from millrace.sources.broker import Broker, Offsets
from millrace.sources.file_system import FileSystem
from millrace.sources.store import VERSION, Store

RECORD_SCHEMA = """
    topic string, partition_no bigint, offset_no bigint, record_ts timestamp,
    msg_key string, msg_body string
"""
RECORD_COLUMNS = (
    "topic",
    "partition_no",
    "offset_no",
    "record_ts",
    "msg_key",
    "msg_body",
)
PARTITION_KEY = ("topic", "partition_no")
POSITION_COLUMNS = ("partition_no", "offset_no")
RECORD_ID_COLUMNS = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("record_ts", "topic", "partition_no", "offset_no")
SENDING_ORDER = ("record_ts", "source")
SOURCE_SCHEMA = "source struct<topic: string, partition_no: bigint, offset_no: bigint>"

# Dead-letter topics for invalid and late records, used in every output log.
QUARANTINE, LATE = SET_ASIDE = "quarantine", "late"

# A file stream matches columns by position, and partition columns come last in each batch.
# This order lets it start reading another stream's output before the first record is written.
_STREAM_SCHEMA = f"""
    partition_no bigint, offset_no bigint, record_ts timestamp, msg_key string, msg_body string,
    {VERSION} bigint, topic string
"""

Log = str | Broker


def filter_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Filter records to ``topics``, or return all records if no topics are given."""
    return records.filter(F.col("topic").isin(*topics)) if topics else records


def scan_topics(spark: SparkSession, log: Log, topics: Sequence[str] = ()) -> DataFrame:
    """Batch-read the currently committed records of ``topics`` (default: all)."""
    if isinstance(log, Broker):
        reader = spark.read.format(broker.FORMAT).options(**log.read_options(topics))
        return broker.from_broker_rows(reader.load())
    return filter_topics(
        spark.read.schema(RECORD_SCHEMA).parquet(log).select(*RECORD_COLUMNS), *topics
    )


def scan_partition(
    spark: SparkSession, log: Log, topic: str, partition: int
) -> DataFrame:
    """Batch-read the committed records of one partition, pruning the others where possible."""
    if isinstance(log, Broker):
        reader = spark.read.format(broker.FORMAT).options(
            **log.read_options([topic], partition)
        )
        return broker.from_broker_rows(reader.load())
    return scan_topics(spark, log, [topic]).filter(F.col("partition_no") == partition)


def read_topic_stream(
    spark: SparkSession,
    log: Log,
    topics: Sequence[str] = (),
    batch_limit: int | None = None,
    starts: Offsets | None = None,
) -> DataFrame:
    """Stream the committed records of ``topics`` (default: all).

    ``batch_limit`` caps the micro-batch size, in files for a directory or records for a broker.
    ``starts`` sets the starting offsets of a new broker stream.
    """
    reader = spark.readStream
    if isinstance(log, Broker):
        reader = reader.format(broker.FORMAT).options(
            **log.read_options(topics, starts=starts)
        )
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return broker.from_broker_rows(reader.load())
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    records = reader.schema(_STREAM_SCHEMA).parquet(_to_stream_path(spark, log))
    return filter_topics(records.select(*RECORD_COLUMNS), *topics)


def topic_or_quarantine(is_valid: Column, topic: Column | str) -> Column:
    """Return ``topic`` for valid records and the quarantine topic otherwise."""
    return F.when(is_valid, topic).otherwise(QUARANTINE)


def with_source(records: DataFrame) -> DataFrame:
    """Save the topic, partition and offset in a ``source`` struct before they are reassigned."""
    return records.withColumn("source", F.struct(*RECORD_ID_COLUMNS))


def send_to_broker(
    records: DataFrame, target: Broker, keep_partitions: bool = False
) -> None:
    """Send records to their Kafka topics with at-least-once delivery."""
    writer = broker.to_broker_rows(records, keep_partitions).write.format(broker.FORMAT)
    writer.options(**target.write_options()).mode("append").save()


def atomic_publish(
    records: DataFrame,
    log_dir: str,
    order: Sequence[str] = (),
    batch_no: int | None = None,
) -> DataFrame:
    """Atomically append records to a log directory and read back the committed batch.

    Each record is written to its ``topic`` and ``partition_no`` with an offset past the end of the
    log. Offsets follow ``order``, using a range sort that spreads a hot partition over many tasks.
    Without ``order`` there is no shuffle. A ``batch_no`` that is already committed is not written
    again, so retries are idempotent.
    """
    store = Store(records.sparkSession, log_dir)
    batch_no = store.next_version() if batch_no is None else batch_no
    batch_df = records.orderBy(*PARTITION_KEY, *order) if order else records
    batch_df = batch_df.withColumn("offset_no", F.monotonically_increasing_id())
    if not store.has(batch_no):
        if batch_no < store.next_version():
            raise ValueError(
                f"Batch {batch_no} would precede batches that are already published."
            )
        last_offset = store.high_mark("offset_no")
        base_offset = 0 if last_offset is None else last_offset + 1
        batch_df = batch_df.withColumn("offset_no", F.col("offset_no") + base_offset)
        store.write(batch_df, batch_no, partition_by=PARTITION_KEY)
    return store.read(batch_df.schema, version=batch_no)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only read directories and globs."""
    if not FileSystem(spark, path).is_file(path):
        return path
    parent, separator, filename = path.rpartition("/")
    return f"{parent}{separator}{{{filename}}}"
