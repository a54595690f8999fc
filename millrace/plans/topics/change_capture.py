"""Table replicas and row histories built from change data capture (CDC) events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changes import (
    CHANGE_ORDER,
    ROW_KEY,
    cdc_apply,
    decode_changes,
    get_latest_changes,
    get_active_rows,
    row_changes,
    build_row_versions,
)
from millrace.schemas import as_struct
from millrace.scratch import new_scratch_path
from millrace.sources.store import Store
from millrace.sources.tables import TOPIC_LOG, read_topics
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import KeyedTable, write_once

CHANGES_TOPIC = "db-changes"
DATABASES = ("blog",)
ROW_FIELDS = "title string, likes bigint"


def start_change_capture(
    run: StreamRun,
    fields: str = ROW_FIELDS,
    databases: Sequence[str] = DATABASES,
    topic: str = CHANGES_TOPIC,
) -> StreamJob:
    """Maintain a replica of the tables in ``databases``, whose rows have an id and ``fields``.

    All events are archived in the ``events`` output directory, partitioned by ``kind``: row
    changes, schema changes and undecodable records. Row changes are then upserted into ``tables``.
    Deleted rows are kept as tombstones so that a redelivered older change cannot restore them.
    """
    events = decode_changes(run.records(topic), fields, databases)
    archive = Store(run.spark, f"{run.output}/events")
    table_store = Store(run.spark, f"{run.output}/tables")
    replica = KeyedTable(table_store, row_changes(events).schema, ROW_KEY, CHANGE_ORDER)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(archive, batch, batch_id, "kind")
        changes = row_changes(archive.read(batch.schema, version=batch_id))
        replica.upsert(get_latest_changes(changes), batch_id)

    query = run.start(events.writeStream.foreachBatch(merge_batch))
    return StreamJob((query,), lambda: get_active_rows(replica.read()))


def write_change_history(
    records: DataFrame,
    output: str,
    fields: str = ROW_FIELDS,
    databases: Sequence[str] = DATABASES,
) -> DataFrame:
    """Write every version of each captured row with its validity interval (SCD Type 2)."""
    versions = build_row_versions(
        row_changes(decode_changes(records, fields, databases))
    )
    history = versions.select(
        "table_name",
        "row_id",
        "version_no",
        *as_struct(fields).names,
        F.col("changed_ms").alias("valid_from_ms"),
        "valid_to_ms",
        "is_current",
    )
    return Store(records.sparkSession, output).replace(history)


def change_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of the blog database from its streaming CDC replica."""
    return start_change_capture(
        StreamRun.over_table(spark, data_dir, TOPIC_LOG)
    ).finish()


def change_capture_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current rows of the blog database from all CDC events in one stateless pass."""
    records = read_topics(spark, data_dir, TOPIC_LOG, CHANGES_TOPIC)
    return cdc_apply(row_changes(decode_changes(records, ROW_FIELDS, DATABASES)))


def change_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the full version history of each row in the blog database."""
    records = read_topics(spark, data_dir, TOPIC_LOG, CHANGES_TOPIC)
    return write_change_history(records, output or new_scratch_path(spark))
