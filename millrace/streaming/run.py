"""Run configuration for streaming jobs, and the handle to a started job."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.scratch import new_scratch_path
from millrace.sources.broker import Broker, Offsets
from millrace.sources.tables import table_path
from millrace.sources.topics import Log, read_topic_stream
from millrace.streaming.settings import query_settings
from millrace.streaming.sweeps import CatchUpScheduler


@dataclass(frozen=True)
class StreamRun:
    """The source, paths and trigger settings of a streaming job.

    ``state`` holds the job's checkpoints and is tied to its ``output``: restarting with both
    resumes the job where it stopped. ``every`` is a trigger interval such as ``"5 seconds"``;
    without it, the job processes all available data and terminates. ``batch_limit`` caps the
    micro-batch size, in files for a directory source and in records for a broker.

    A job that publishes new records hashes their keys into ``partitions`` partitions, a count that
    must not change afterwards. If ``broker`` is set, all published records are also sent to it.
    """

    spark: SparkSession
    source: Log
    output: str
    state: str
    every: str | None = None
    batch_limit: int | None = None
    partitions: int = 12
    broker: Broker | None = None

    @classmethod
    def once(cls, spark: SparkSession, source: Log) -> "StreamRun":
        """Create a one-off run with its output and state in a new scratch directory."""
        scratch_dir = new_scratch_path(spark)
        return cls(spark, source, f"{scratch_dir}/output", f"{scratch_dir}/state")

    @classmethod
    def over_table(
        cls, spark: SparkSession, data_dir: str, table_name: str
    ) -> "StreamRun":
        """Create a one-off run that reads a log table in ``data_dir``."""
        return cls.once(spark, table_path(data_dir, table_name))

    def part(self, name: str) -> "StreamRun":
        """Derive a run with its own subdirectories, for one query of a multi-query job."""
        return replace(
            self, output=f"{self.output}/{name}", state=f"{self.state}/{name}"
        )

    def records(
        self, *topics: str, starting_offsets: Offsets | None = None
    ) -> DataFrame:
        """Read ``topics`` from the source as a stream. Defaults to all topics."""
        return read_topic_stream(
            self.spark, self.source, topics, self.batch_limit, starting_offsets
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this run's trigger, checkpointing under ``state``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.state}/checkpoint"
        )
        with query_settings(self.spark, self.state):
            return writer.start()


@dataclass(frozen=True)
class StreamJob:
    """A handle to a started job. ``read`` returns its committed output at any time."""

    queries: tuple[StreamingQuery | CatchUpScheduler, ...]
    read: Callable[[], DataFrame]

    def finish(
        self, on_poll: Callable[["StreamJob"], object] = lambda job: None
    ) -> DataFrame:
        """Await termination and return the job's output. If one query fails, all are stopped.

        ``on_poll`` is called with the job about once a second, and once more after it terminates.
        """
        try:
            terminated = False
            while not terminated:
                terminated = all([query.awaitTermination(1) for query in self.queries])
                on_poll(self)
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Uncommitted work is hidden from readers and reprocessed on restart."""
        for query in self.queries:
            query.stop()

    def viewed(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy of this job whose ``read`` applies ``transform`` to the output."""
        return replace(self, read=lambda: transform(self.read()))

    def alongside(self, other: "StreamJob") -> "StreamJob":
        """Return a copy of this job that also awaits and stops the queries of ``other``."""
        return replace(self, queries=self.queries + other.queries)
