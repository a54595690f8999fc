"""Word count jobs: totals, running counts, periodic snapshots and corpus-wide counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import HOUR_MS
from millrace.operators.routing import TARGET_PARTITION_COLUMN, repartition_by_key
from millrace.operators.rows import as_records
from millrace.operators.words import (
    line_split,
    periodic_snapshot,
    running_word_count,
    word_count,
)
from millrace.plans.words.streams import SENTENCES, read_word_stream
from millrace.scratch import new_scratch_path
from millrace.sources.store import VERSION, Store
from millrace.sources.tables import TOPIC_LOG, read_table, read_topics
from millrace.sources.topics import (
    ARRIVAL_ORDER,
    SENDING_ORDER,
    SOURCE_SCHEMA,
    with_source,
)
from millrace.streaming.carry import KeyedState, StepResult, Tables, carry_sink
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import changelog_sink, snapshot_sink

TOTALS_TOPIC = "latest-word-counts"
RUNNING_TOPIC = "running-word-counts"

# Output line formats. Downstream consumers depend on these.
TOTAL_LINE_FORMAT = "%-15s->%4d"
RUNNING_LINE_FORMAT = "%-15s -> %4d"

_TOTALS_SCHEMA = "word string, occurrences bigint"
_RUNNING_SCHEMA = f"""
    topic string, msg_key string, msg_body string, record_ts timestamp,
    {SOURCE_SCHEMA}, pos int, count_so_far bigint
"""


def start_word_count(run: StreamRun, topic: str = SENTENCES) -> StreamJob:
    """Maintain all-time word counts and publish each batch's updates, keyed by word."""
    counts = word_count(read_word_stream(run, topic))
    line = F.format_string(TOTAL_LINE_FORMAT, "word", "occurrences")
    return changelog_sink(
        as_records(counts, TOTALS_TOPIC, F.col("word"), line), run, ["word"]
    )


def start_running_word_count(run: StreamRun, topic: str = SENTENCES) -> StreamJob:
    """Publish one record per word occurrence, with its running count and its line's timestamp.

    Lines are counted in arrival order. Each batch writes state only for the words it contains.
    """
    lines = run.records(topic)
    state_schemas = {"totals": KeyedState(_TOTALS_SCHEMA, ["word"])}
    output = OutputLog(run, [*SENDING_ORDER, "pos"])
    return carry_sink(
        lines, run, _count_batch, _RUNNING_SCHEMA, state_schemas, output=output
    )


def start_word_snapshots(run: StreamRun, topic: str = SENTENCES) -> StreamJob:
    """Snapshot all word counts, including unchanged ones, on every trigger that has new lines."""
    return snapshot_sink(word_count(read_word_stream(run, topic)), run)


def read_snapshots(run: StreamRun) -> DataFrame:
    """Read all snapshots from :func:`start_word_snapshots`, with a 1-based ``snapshot_no``."""
    snapshots = Store(run.spark, run.output).read_all(_TOTALS_SCHEMA)
    return snapshots.select(
        (F.col(VERSION) + 1).alias("snapshot_no"), "word", "occurrences"
    )


def write_sharded_word_counts(
    texts: DataFrame, column: str, output: str, shards: int
) -> DataFrame:
    """Count the words in ``column`` and write to ``shards`` directories, partitioned by word."""
    counts = repartition_by_key(word_count(line_split(texts, column)), "word", shards)
    store = Store(texts.sparkSession, output)
    return store.replace(
        counts.withColumnRenamed(TARGET_PARTITION_COLUMN, "shard"), "shard"
    )


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count and formatted line for each word in the sentences topic."""
    counts = start_word_count(StreamRun.over_table(spark, data_dir, TOPIC_LOG)).finish()
    return counts.select("word", "occurrences", F.col("msg_body").alias("line"))


def running_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word occurrence in the sentences topic with its running count."""
    counts = start_running_word_count(
        StreamRun.over_table(spark, data_dir, TOPIC_LOG)
    ).finish()
    return counts.select(
        "source.partition_no",
        "source.offset_no",
        "pos",
        F.col("msg_key").alias("word"),
        "record_ts",
        "count_so_far",
    )


def word_count_snapshots(
    spark: SparkSession, data_dir: str, interval_ms: int = HOUR_MS
) -> DataFrame:
    """Return all running word counts at the end of each interval in which a sentence arrived."""
    lines = read_topics(spark, data_dir, TOPIC_LOG, SENTENCES)
    return periodic_snapshot(lines, "msg_body", "record_ts", interval_ms)


def corpus_word_count_sharded(
    spark: SparkSession, data_dir: str, shards: int = 4, output: str | None = None
) -> DataFrame:
    """Return each word's count across all documents, along with its output shard."""
    documents = read_table(spark, data_dir, "documents")
    return write_sharded_word_counts(
        documents, "text", output or new_scratch_path(spark), shards
    )


def _count_batch(lines: DataFrame, carried: Tables) -> StepResult:
    counts = running_word_count(lines, "msg_body", ARRIVAL_ORDER, carried["totals"])
    line = F.format_string(RUNNING_LINE_FORMAT, "word", "count_so_far")
    return StepResult(
        as_records(with_source(counts), RUNNING_TOPIC, F.col("word"), line).drop(
            "word"
        ),
        {
            "totals": counts.groupBy("word").agg(
                F.max("count_so_far").alias("occurrences")
            )
        },
        shared=[counts],
    )
