"""Streaming sinks. File-based sinks are exactly-once across failures and restarts."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.logs import latest_by_key
from millrace.schemas import Schema, empty_dataframe
from millrace.scratch import cached
from millrace.sources import broker
from millrace.sources.broker import Broker
from millrace.sources.store import VERSION, Store
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun

ReportCallback = Callable[[DataFrame], None]


class KeyedTable:
    """A merge-on-read table that supports upserts without a full rewrite each time.

    Each version stores only the changed rows, and reads select the latest row per key by ``order``.
    The first version in each range of ``span`` version numbers is a full snapshot, which limits how
    many versions a reader must merge. Earlier ranges are then no longer read and can be archived.
    """

    def __init__(
        self,
        store: Store,
        schema: Schema,
        keys: Sequence[str],
        order: Sequence[str] = (VERSION,),
        span: int = 32,
    ):
        self._store = store
        self._schema = schema
        self._span = span
        self._keys, self._order = keys, order

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only versions earlier than ``before``."""
        return _read_latest_rows(
            self._store, self._schema, self._live(before), self._keys, self._order
        )

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Commit ``changes`` (at most one row per key) unless ``version`` is already committed."""
        active_versions = self._live()
        if (
            active_versions
            and version // self._span > active_versions[-1] // self._span
        ):
            existing_df = self._store.read_all(self._schema, versions=active_versions)
            combined_df = existing_df.unionByName(
                changes.withColumn(VERSION, F.lit(version))
            )
            changes = latest_by_key(combined_df, self._keys, self._order).drop(VERSION)
        write_once(self._store, changes, version)

    def _live(self, before: int | None = None) -> list[int]:
        versions = [v for v in self._store.versions() if before is None or v < before]
        return [v for v in versions if v // self._span == versions[-1] // self._span]


class Failure(NamedTuple):
    """The error callback's payload: invalid ``records``, or the ``error`` that ended the job."""

    records: DataFrame | None = None
    error: Exception | None = None


def write_once(
    store: Store, batch: DataFrame, batch_id: int, *partition_by: str
) -> None:
    """Commit a micro-batch idempotently by batch ID. A replayed batch writes nothing."""
    if store.has(batch_id):
        _consume(batch)
    else:
        store.write(batch, batch_id, partition_by)


def table_sink(stream: DataFrame, run: StreamRun, *partition_by: str) -> StreamJob:
    """Append rows to a Parquet table, whose commit log hides uncommitted batches from readers."""
    writer = stream.writeStream.format("parquet").option("path", run.output)
    query = run.start(writer.partitionBy(*partition_by))
    reader = run.spark.read.schema(stream.schema)
    return StreamJob(
        (query,), lambda: reader.parquet(run.output).select(*stream.columns)
    )


def topic_sink(records: DataFrame, run: StreamRun) -> StreamJob:
    """Route records by their ``topic`` column into an output log that other jobs can read.

    Records keep their partition, offset and timestamp. All topics, including the quarantine topic,
    are written in a single pass and committed atomically.
    """
    if run.broker:
        return _log_sink(records, run, OutputLog(run, keep_places=True), "append")
    return table_sink(records, run, "topic")


def results_sink(
    records: DataFrame,
    run: StreamRun,
    output_mode: str = "append",
    order: Sequence[str] = (),
) -> StreamJob:
    """Publish a query's results as new records in an output log, using ``output_mode``."""
    return _log_sink(records, run, OutputLog(run, order), output_mode)


def changelog_sink(
    records: DataFrame, run: StreamRun, keys: Sequence[str]
) -> StreamJob:
    """Publish the aggregate rows updated by each batch.

    Reading the job returns the latest row per key. The output log retains the full history.
    """
    store = Store(run.spark, run.output)

    def read_latest() -> DataFrame:
        return _read_latest_rows(
            store, records.schema, store.versions("topic=*"), keys, [VERSION]
        )

    return replace(results_sink(records, run, "update"), read=read_latest)


def snapshot_sink(agg_df: DataFrame, run: StreamRun) -> StreamJob:
    """Write the full aggregate after each batch. Reading the job returns the latest snapshot."""
    store = Store(run.spark, run.output)
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        partial(write_once, store)
    )
    return StreamJob((run.start(writer),), lambda: store.read(agg_df.schema))


def upsert_sink(
    agg_df: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    report: ReportCallback | None = None,
) -> StreamJob:
    """Upsert the aggregate rows updated by each batch into a :class:`KeyedTable`.

    ``report`` is called with the full table after each batch.
    """
    table = KeyedTable(Store(run.spark, run.output), agg_df.schema, keys)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
        if report:
            report(table.read())

    query = run.start(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
    return StreamJob((query,), table.read)


def file_line_sink(stream: DataFrame, run: StreamRun, *partition_by: str) -> StreamJob:
    """Append the ``value`` column to UTF-8 text files, ending each value with a line feed."""
    lines_df = stream.select("value", *partition_by)
    writer = lines_df.writeStream.format("text").option("path", run.output)

    def read() -> DataFrame:
        # Partition discovery only finds the partition columns once a file exists.
        output_df = run.spark.read.text(run.output)
        return empty_dataframe(run.spark, lines_df.schema).unionByName(
            output_df, allowMissingColumns=True
        )

    return StreamJob((run.start(writer.partitionBy(*partition_by)),), read)


def broker_sink(
    records: DataFrame, run: StreamRun, target: Broker, keep_partitions: bool = False
) -> StreamingQuery:
    """Send records, such as another job's output log, to a broker with at-least-once delivery."""
    writer = broker.to_broker_rows(records, keep_partitions).writeStream.format(
        broker.FORMAT
    )
    return run.start(writer.options(**target.write_options()))


def callback_sink(
    open_stream: Callable[[], DataFrame],
    run: StreamRun,
    on_values: Callable[[DataFrame], None],
    on_error: Callable[[Failure], None],
    on_start: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Pass each micro-batch from ``open_stream()`` to callbacks, blocking until the stream ends.

    Rows where ``usable`` is true go to ``on_values`` and invalid rows to ``on_error``, both as
    DataFrames. A batch is committed only after both return, so delivery is at-least-once. A source
    or callback failure terminates the stream and is passed to ``on_error``. ``on_start`` receives
    the running query; stopping it is not an error.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            on_values(batch.filter("usable").drop("usable"))
            invalid_df = batch.filter(~F.col("usable")).drop("usable")
            if not invalid_df.isEmpty():
                on_error(Failure(records=invalid_df))

    try:
        query = run.start(open_stream().writeStream.foreachBatch(process_batch))
        if on_start:
            on_start(query)
        query.awaitTermination()
    except PySparkException as error:
        on_error(Failure(error=error))


def _log_sink(
    records: DataFrame, run: StreamRun, log: OutputLog, output_mode: str
) -> StreamJob:
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if log.store.has(batch_id):
            _consume(batch)
        log.commit(batch, batch_id)
        log.forward(batch_id)

    query = run.start(
        records.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    )
    return StreamJob((query,), partial(log.read, records.schema))


def _consume(batch: DataFrame) -> None:
    """Force evaluation of a batch with a no-op write.

    Stateful operators commit their state only if the batch is consumed, even on replay.
    """
    batch.write.format("noop").mode("append").save()


def _read_latest_rows(
    store: Store,
    schema: Schema,
    versions: Sequence[int],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the latest row per key. Keys are unique per version, so one version needs no merge."""
    df = store.read_all(schema, versions=versions)
    return (latest_by_key(df, keys, order) if len(versions) > 1 else df).drop(VERSION)
