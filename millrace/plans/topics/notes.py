"""Jobs for free-form notes: schemaless JSON objects keyed by station address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.codecs import json_to_map
from millrace.operators.logs import count_by_field
from millrace.operators.routing import route_by_suffix
from millrace.sources.tables import TOPIC_LOG, read_topics
from millrace.sources.topics import POSITION_COLUMNS
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import ReportCallback, upsert_sink

NOTES_TOPIC = "notes"


def start_member_counts(
    run: StreamRun,
    field: str = "title",
    topic: str = NOTES_TOPIC,
    report: ReportCallback | None = None,
) -> StreamJob:
    """Count notes by the string value of one JSON field, ignoring all other fields.

    Each batch upserts the changed counts into the output table and passes all counts to ``report``.
    """
    return upsert_sink(count_by_field(run.records(topic), field), run, [field], report)


def title_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final note count per title. Notes without a title form a single group."""
    return start_member_counts(
        StreamRun.over_table(spark, data_dir, TOPIC_LOG)
    ).finish()


def notes_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode notes into one row per JSON field, as strings. Empty notes yield one null entry."""
    notes = json_to_map(read_topics(spark, data_dir, TOPIC_LOG, NOTES_TOPIC))
    return notes.select(
        *POSITION_COLUMNS,
        F.explode_outer("members").alias("entry_name", "entry_value"),
        F.size("members").alias("entries"),
    )


def notes_route_by_suffix(
    spark: SparkSession, data_dir: str, partitions: int = 4
) -> DataFrame:
    """Assign each note a partition based on the numeric suffix of its station address."""
    notes = read_topics(spark, data_dir, TOPIC_LOG, NOTES_TOPIC).select(
        *POSITION_COLUMNS, "msg_key"
    )
    return route_by_suffix(notes, "msg_key", partitions)
