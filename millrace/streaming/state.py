"""Stateful operators built on Spark's keyed state, which is checkpointed and survives restarts."""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from millrace.functions.json_values import to_json_string
from millrace.operators.windows import with_watermark
from millrace.schemas import as_struct

# Spark drops rows at or before the watermark. Delaying it by one millisecond keeps rows whose
# event time equals the maximum seen so far.
_TIE_MS = 1

_ROWS_PER_CHUNK = 10_000
_DIGEST = "_digest"


class Transition(NamedTuple):
    """A key's new ``state`` (None clears it) and the ``rows`` to emit for that key."""

    state: tuple | None
    rows: Sequence[tuple] = ()


class Processor(Protocol):
    """User-defined per-key logic. State and output rows are tuples matching their schemas."""

    state_schema: str
    output_schema: str

    def on_rows(self, state: tuple | None, rows: Sequence[Row]) -> Transition:
        """Process a bounded chunk of the key's new rows. Chunk order is not guaranteed."""

    def on_time(self, state: tuple, now_ms: int) -> Transition:
        """Handle the current stream time. Called after new rows and when the key's timer expires."""

    def timer_ms(self, state: tuple) -> int | None:
        """Return the time after which :meth:`on_time` must run, even without new rows."""


def process_with_state(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    processor: Processor,
    grace_ms: int = 0,
) -> DataFrame:
    """Run ``processor`` per key and return the key columns followed by its output columns.

    Stream time is the maximum ``time_col`` (epoch ms) of earlier batches minus ``grace_ms``. Older
    rows are dropped as late. All rows for a key go to one task, so pre-aggregate hot keys.
    """
    schema = as_struct(stream.select(*keys).schema, processor.output_schema)
    grouped = with_watermark(stream, time_col, grace_ms + _TIE_MS).groupBy(*keys)
    adapter = _StatefulProcessorAdapter(processor, schema.names)
    return grouped.transformWithState(
        adapter, schema, outputMode="Append", timeMode="EventTime"
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, emitting one row per key in the batch where it first appears.

    Keys stay in state indefinitely, but only as SHA-256 digests. ``dropDuplicates`` alone would
    shuffle every duplicate of a key to one task, so each task first deduplicates within each Arrow
    batch.
    """
    hashed_df = stream.withColumn(
        _DIGEST, F.unhex(F.sha2(to_json_string(F.struct(*keys)), 256))
    )
    locally_deduped_df = hashed_df.mapInArrow(_deduplicate_batches, hashed_df.schema)
    return locally_deduped_df.dropDuplicates([_DIGEST]).drop(_DIGEST)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch[_DIGEST].dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(codes, return_index=True)[1])


class _StatefulProcessorAdapter(StatefulProcessor):
    """Manages the state and a single timer per key for a :class:`Processor`."""

    def __init__(self, processor: Processor, columns: Sequence[str]):
        self._processor = processor
        self._columns = columns
        self._state_schema = as_struct(processor.state_schema)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._stored = handle.getValueState("state", self._state_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        state = self._stored.get()
        if (
            state is not None
            and (expiry_ms := self._processor.timer_ms(state)) is not None
        ):
            self._handle.deleteTimer(expiry_ms)
        while chunk := list(islice(rows, _ROWS_PER_CHUNK)):
            state, output_rows = self._processor.on_rows(state, chunk)
            yield from self._output(key, output_rows)
        yield from self._store_at(key, state, timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._store_at(key, self._stored.get(), timerValues)

    def _store_at(
        self, key: tuple, state: tuple | None, timer_values: TimerValues
    ) -> Iterator[Row]:
        if state is not None:
            now_ms = timer_values.getCurrentWatermarkInMs() + _TIE_MS
            state, output_rows = self._processor.on_time(state, now_ms)
            yield from self._output(key, output_rows)
        if state is None:
            self._stored.clear()
            return
        self._stored.update(state)
        if (expiry_ms := self._processor.timer_ms(state)) is not None:
            self._handle.registerTimer(expiry_ms)

    def _output(self, key: tuple, output_rows: Sequence[tuple]) -> list[Row]:
        return [Row(*self._columns)(*key, *values) for values in output_rows]
