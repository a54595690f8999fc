"""Output logs partitioned by message key.

Each new record is assigned a unique partition and offset. The partition is a hash of the key, and
the offset is greater than those of all earlier batches. A log partition is only a column value,
not a Spark partition, so a hot key is still written by many tasks.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.positions import row_index_in_partition
from millrace.schemas import Schema
from millrace.scratch import cached
from millrace.sources.store import VERSION, Store
from millrace.sources.topics import RECORD_SCHEMA, SET_ASIDE, send_to_broker
from millrace.streaming.run import StreamRun

# Unordered writes interleave offsets across tasks, using this assumed task count as the stride.
_MAX_TASKS = 1 << 20


class OutputLog:
    """A log stored in a run's output directory and forwarded to its broker, if configured.

    Within a batch, offsets are assigned in ``order``, which can be omitted if keys are unique per
    batch. With ``keep_places``, records retain their existing partition and offset.
    """

    def __init__(
        self, run: StreamRun, order: Sequence[str] = (), keep_places: bool = False
    ):
        self.store = Store(run.spark, run.output)
        self._run = run
        self._order = order
        self._keep_places = keep_places
        self._next_offset = self._first_unmeasured = 0

    def commit(self, records: DataFrame, version: int, costly: bool = True) -> None:
        """Write ``records`` as ``version`` unless it exists, adding ``record_ts`` if missing.

        Sorting scans the records several times, so they are cached if ``costly`` is true.
        """
        if self.store.has(version):
            return
        if "record_ts" not in records.columns:
            records = records.withColumn("record_ts", F.current_timestamp())
        task_id = F.spark_partition_id().cast("bigint")
        if self._keep_places:
            self.store.write(records, version, ["topic"])
        elif self._order:
            with (
                cached(records) if costly else nullcontext(records.count())
            ) as row_count:
                sorted_df = records.orderBy(*self._order)
                self._append(
                    sorted_df, task_id * row_count + row_index_in_partition(), version
                )
        else:
            self._append(
                records, row_index_in_partition() * _MAX_TASKS + task_id, version
            )

    def forward(self, version: int) -> None:
        """Send a committed version to the broker, if configured, excluding ``SET_ASIDE`` topics.

        After a failure a version may be redelivered, with the same ``source`` headers.
        """
        if self._run.broker and self.store.has(version):
            committed_df = self.store.read(RECORD_SCHEMA, version=version)
            send_to_broker(
                committed_df.filter(~F.col("topic").isin(*SET_ASIDE)), self._run.broker
            )

    def read(self, schema: Schema) -> DataFrame:
        """Return all committed records."""
        return self.store.read_all(schema).drop(VERSION)

    def _append(
        self, records: DataFrame, relative_offset: Column, version: int
    ) -> None:
        max_offset = self.store.high_mark("offset_no", since=self._first_unmeasured)
        self._next_offset = self._next_offset if max_offset is None else max_offset + 1
        self._first_unmeasured = version
        offset_df = records.withColumn("offset_no", relative_offset + self._next_offset)
        partition_key = F.coalesce("msg_key", F.col("offset_no").cast("string"))
        partition = F.pmod(F.xxhash64(partition_key), F.lit(self._run.partitions))
        self.store.write(
            offset_df.withColumn("partition_no", partition), version, ["topic"]
        )
