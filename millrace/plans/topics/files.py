"""Text file source and sink connectors for records with a schema/payload envelope."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import to_json_string
from millrace.operators.codecs import unwrap_payload, wrap_with_schema
from millrace.operators.rows import as_records, hoist_field, insert_field
from millrace.sources.tables import TOPIC_LOG
from millrace.sources.text_files import read_line_stream
from millrace.sources.topics import RECORD_COLUMNS, filter_topics, topic_or_quarantine
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import file_line_sink, results_sink

LINES_TOPIC = "connect-lines"


def start_file_source(
    run: StreamRun, data_source: str = "files", topic: str = LINES_TOPIC
) -> StreamJob:
    """Watch the run's source directory for files and publish each line once.

    Each record has a ``schema`` and a ``payload`` containing ``line`` and ``data_source``.
    """
    lines = read_line_stream(run.spark, run.source, run.batch_limit)
    tagged = insert_field(
        hoist_field(lines, "value", "line"), "value", "data_source", data_source
    )
    bodies = wrap_with_schema(tagged, "value").select("msg_body")
    return results_sink(as_records(bodies, topic, F.lit(None), F.col("msg_body")), run)


def start_file_sink(run: StreamRun, topic: str = LINES_TOPIC) -> StreamJob:
    """Write each record's payload to text files, using ``null`` for a missing payload.

    Records without an envelope are written as JSON lines to the output's quarantine directory.
    """
    is_wrapped = F.col("wrapped")
    text = F.when(is_wrapped, F.coalesce("payload", F.lit("null")))
    lines = unwrap_payload(run.records(topic), "line").select(
        text.otherwise(to_json_string(F.struct(*RECORD_COLUMNS))).alias("value"),
        topic_or_quarantine(is_wrapped, topic).alias("topic"),
    )
    job = file_line_sink(lines, run, "topic")
    return job.viewed(
        lambda output: filter_topics(output, topic).select(F.col("value").alias("line"))
    )


def file_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct line in the files written from the connector topic."""
    lines = start_file_sink(StreamRun.over_table(spark, data_dir, TOPIC_LOG)).finish()
    return lines.groupBy("line").agg(F.count("*").alias("copies"))
