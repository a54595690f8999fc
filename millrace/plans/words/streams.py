"""Streaming word jobs: split lines into words, route them to topics, or enrich them by lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import as_of_lookup, lookup
from millrace.operators.logs import global_table, latest_by_key
from millrace.operators.rows import as_records, branch
from millrace.operators.words import length_by_initial, line_split
from millrace.sources.tables import TOPIC_LOG
from millrace.sources.topics import (
    POSITION_COLUMNS,
    SENDING_ORDER,
    SOURCE_SCHEMA,
    filter_topics,
    scan_topics,
    with_source,
)
from millrace.streaming.carry import KeyedState, StepResult, Tables, carry_sink
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import changelog_sink, results_sink, table_sink

SENTENCES = "sentences"
WORDS_TOPIC = "words"
COUNTS_TOPIC = "word-counts"
ENRICHED_TOPIC = "enriched-words"
BRANCH_TOPICS = {"A": "words-a", "B": "words-b", "C": "words-c"}

# Message format for word-length sums. Downstream consumers depend on it.
SUM_LINE_FORMAT = "%-15s-> Sum:%4d"

_WORD_ORDER = (*SENDING_ORDER, "pos")
_COUNT_PATTERN = r"\A[0-9]{1,18}\z"


def read_word_stream(run: StreamRun, topic: str = SENTENCES) -> DataFrame:
    """Stream a topic of text lines as one row per word, with ``pos`` and the record metadata."""
    return line_split(run.records(topic), "msg_body")


def start_line_split(run: StreamRun, topic: str = SENTENCES) -> StreamJob:
    """Publish one record per word, in order, with its line's key and ``source`` position."""
    words = with_source(read_word_stream(run, topic))
    records = as_records(words, WORDS_TOPIC, F.col("msg_key"), F.col("word"))
    return results_sink(records.drop("word"), run, order=_WORD_ORDER)


def start_word_branches(run: StreamRun, topic: str = SENTENCES) -> StreamJob:
    """Route each word to one of three topics: A if it starts with "a", B if with "b", else C.

    A publishes the running sum of word lengths to the ``sums`` output log. B and C publish one
    record per word to the ``words`` output log. Reading the job returns an ``amount`` per record:
    the latest sum for A, or 1 for B and C.
    """
    word = F.col("word")
    routes = {
        BRANCH_TOPICS["A"]: word.startswith("a"),
        BRANCH_TOPICS["B"]: word.startswith("b"),
    }
    words = branch(read_word_stream(run, topic), routes, default=BRANCH_TOPICS["C"])
    is_branch_a = F.col("branch") == BRANCH_TOPICS["A"]

    lengths = length_by_initial(words.filter(is_branch_a))
    sum_line = F.format_string(SUM_LINE_FORMAT, "initial", "letters")
    sums = as_records(lengths, BRANCH_TOPICS["A"], F.col("initial"), sum_line)
    sums_job = changelog_sink(sums, run.part("sums"), ["msg_key"])

    records = as_records(
        with_source(words.filter(~is_branch_a)), F.col("branch"), word, word
    )
    words_job = results_sink(
        records.drop("word", "branch"), run.part("words"), order=_WORD_ORDER
    )

    def combine_amounts(latest_sums: DataFrame) -> DataFrame:
        word_amounts = words_job.read().select(
            "topic", "msg_key", F.lit(1).alias("amount")
        )
        return word_amounts.union(latest_sums.select("topic", "msg_key", "letters"))

    return sums_job.alongside(words_job).viewed(combine_amounts)


def start_word_lookup(
    run: StreamRun, topic: str = SENTENCES, counts_topic: str = COUNTS_TOPIC
) -> StreamJob:
    """Write each word enriched with its ``table_count`` from a changelog topic, if it has one.

    The changelog is fully loaded before the first lookup. Message bodies must be digit-only counts
    or null (a tombstone); anything else is skipped.
    """
    updates = _filter_count_updates(scan_topics(run.spark, run.source, [counts_topic]))
    counts = global_table(updates, "word", "table_count", "bigint")
    enriched = lookup(read_word_stream(run, topic), counts, "word")
    return table_sink(
        enriched.select(*POSITION_COLUMNS, "pos", "word", "table_count"), run
    )


def start_word_temporal_join(
    run: StreamRun, topic: str = SENTENCES, counts_topic: str = COUNTS_TOPIC
) -> StreamJob:
    """Publish each word once, with the changelog's ``table_count`` as of the word's arrival.

    Unlike in :func:`start_word_lookup`, the lookup table is updated while the job runs. An update
    applies to lines with the same or a later timestamp and never changes a published record.
    """

    def enrich_batch(records: DataFrame, state: Tables) -> StepResult:
        updates = _filter_count_updates(filter_topics(records, counts_topic)).select(
            F.col("msg_key").alias("word"),
            F.col("msg_body").cast("bigint").alias("table_count"),
            "record_ts",
            *POSITION_COLUMNS,
        )
        words = line_split(with_source(filter_topics(records, topic)), "msg_body")
        joined = as_of_lookup(
            words, updates, "word", "record_ts", POSITION_COLUMNS, state["table"]
        )
        enriched = as_records(
            joined, ENRICHED_TOPIC, F.col("word"), F.col("table_count")
        )
        latest_counts = latest_by_key(
            updates, ["word"], ["record_ts", *POSITION_COLUMNS]
        )
        return StepResult(
            enriched, {"table": latest_counts.select("word", "table_count")}
        )

    count_schema = "word string, table_count bigint"
    return carry_sink(
        run.records(topic, counts_topic),
        run,
        enrich_batch,
        f"{SOURCE_SCHEMA}, pos int, {count_schema}",
        {"table": KeyedState(count_schema, ["word"])},
        output=OutputLog(run, _WORD_ORDER),
    )


def line_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word of the sentences topic, lowercased, with its source record and position."""
    words = start_line_split(StreamRun.over_table(spark, data_dir, TOPIC_LOG)).finish()
    position_cols = "source.partition_no", "source.offset_no", "pos"
    return words.select(*position_cols, F.col("msg_body").alias("word"), "msg_key")


def word_branches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per branch and key: summed word length for A, word counts for B and C."""
    records = start_word_branches(
        StreamRun.over_table(spark, data_dir, TOPIC_LOG)
    ).finish()
    totals = records.groupBy("topic", "msg_key").agg(F.sum("amount"))
    branch_names = {topic: name for name, topic in BRANCH_TOPICS.items()}
    return totals.toDF("branch", "out_key", "amount").replace(
        branch_names, subset="branch"
    )


def word_table_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word of the sentences topic with the count an upstream system published."""
    return start_word_lookup(StreamRun.over_table(spark, data_dir, TOPIC_LOG)).finish()


def _filter_count_updates(changelog: DataFrame) -> DataFrame:
    body = F.col("msg_body")
    return changelog.filter(
        F.col("msg_key").isNotNull() & (body.isNull() | body.rlike(_COUNT_PATTERN))
    )
