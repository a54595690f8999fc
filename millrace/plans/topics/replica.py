"""Replicate an entire database from a single change data capture (CDC) stream."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.changes import (
    CHANGE_ORDER,
    CapturedTable,
    parse_change_envelopes,
    decode_table_changes,
)
from millrace.operators.logs import latest_by_key
from millrace.operators.rows import merge_streams
from millrace.plans.topics.change_capture import CHANGES_TOPIC
from millrace.scratch import cached
from millrace.session import run_concurrently
from millrace.sources.store import Store
from millrace.sources.topics import QUARANTINE, RECORD_COLUMNS
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import KeyedTable, write_once

_STORED_COLUMNS = ("key", "row", "deleted", *CHANGE_ORDER)


def start_replica(
    run: StreamRun,
    tables: Mapping[str, CapturedTable],
    databases: Sequence[str],
    topic: str = CHANGES_TOPIC,
) -> StreamJob:
    """Maintain typed replicas of the ``tables`` in ``databases``, each with its own primary key.

    Replicas are stored under ``tables`` in the output. The latest change per key is chosen by
    database log order, regardless of arrival order, so deleted rows are kept as tombstones. Events
    that do not match their table's schema or belong to undeclared tables go to the ``rejects`` log.
    Reading the job returns the active rows of all tables, each with its ``table_name``.
    """
    events = parse_change_envelopes(run.records(topic), databases)
    reject_store = Store(run.spark, f"{run.output}/rejects")

    def get_table_changes(name: str, events: DataFrame) -> DataFrame:
        table_events = events.filter(F.col("table_name") == name)
        return decode_table_changes(table_events, CapturedTable(*tables[name]))

    replicas = {
        name: KeyedTable(
            Store(run.spark, f"{run.output}/tables/{name}"),
            get_table_changes(name, events).select(*_STORED_COLUMNS).schema,
            ["key"],
            CHANGE_ORDER,
        )
        for name in tables
    }

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        is_declared = F.col("table_name").isin(*tables).eqNullSafe(True)
        invalid_dfs = [batch.filter(~is_declared)]
        writes = []
        for name, replica in replicas.items():
            changes = get_table_changes(name, batch)
            latest = latest_by_key(
                changes.filter("usable").select(*_STORED_COLUMNS), ["key"], CHANGE_ORDER
            )
            writes.append(partial(replica.upsert, latest, batch_id))
            invalid_dfs.append(changes.filter(~F.col("usable")))
        rejected = merge_streams(*[df.select(*RECORD_COLUMNS) for df in invalid_dfs])
        rejected = rejected.withColumn("topic", F.lit(QUARANTINE))
        writes.append(partial(write_once, reject_store, rejected, batch_id, "topic"))
        with cached(batch):
            run_concurrently(run.spark, writes)

    def read_active_rows() -> DataFrame:
        active_dfs = [
            replica.read()
            .filter(~F.col("deleted"))
            .select(F.lit(name).alias("table_name"), "row.*")
            for name, replica in replicas.items()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), active_dfs
        )

    return StreamJob(
        (run.start(events.writeStream.foreachBatch(merge_batch)),), read_active_rows
    )
