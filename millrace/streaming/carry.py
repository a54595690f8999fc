"""Order-dependent stream processing, implemented as batch steps with persistent state tables.

Spark's keyed state operators send all rows for a key to one task, unordered. A step built from
batch operators can range-sort and split hot keys instead. It returns its state, such as running
totals per key, as tables that are persisted and passed to the next micro-batch.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.schemas import Schema
from millrace.scratch import cached
from millrace.session import run_concurrently
from millrace.sources.store import RollingStore, Store
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import KeyedTable
from millrace.streaming.sweeps import CatchUpScheduler

Tables = Mapping[str, DataFrame]


class KeyedState(NamedTuple):
    """A state table updated by upsert: a step returns only the changed rows, one per key."""

    schema: Schema
    keys: Sequence[str]


class StepResult(NamedTuple):
    """A step's output records (if any), each with a ``topic``, and its updated state tables.

    List expensive DataFrames that both depend on in ``shared`` to compute them only once.
    """

    records: DataFrame | None
    carried: Tables
    shared: Sequence[DataFrame] = ()


def carry_sink(
    stream: DataFrame,
    run: StreamRun,
    step: Callable[[DataFrame, Tables], StepResult],
    output_schema: Schema,
    state_schemas: Mapping[str, Schema | KeyedState],
    flush_step: Callable[[Tables], StepResult] | None = None,
    output: OutputLog | None = None,
) -> StreamJob:
    """Run ``step(batch, state)`` on every micro-batch and publish its records exactly once.

    State tables start empty. Each step overwrites them, except :class:`KeyedState` tables, which
    are upserted. Empty batches are skipped. ``flush_step`` runs whenever the job has caught up
    with its source, to emit records that earlier steps have buffered.

    Output and state are committed under a version derived from the batch ID, and a step only sees
    state from earlier batches. A replay therefore produces the same result and completes any
    missing writes.
    """
    output = output or OutputLog(run)
    snapshots = RollingStore(run.spark, f"{run.state}/carried")
    keyed = {
        name: KeyedTable(Store(run.spark, f"{run.state}/keyed/{name}"), *spec, span=64)
        for name, spec in state_schemas.items()
        if isinstance(spec, KeyedState)
    }
    unkeyed = {
        name: schema for name, schema in state_schemas.items() if name not in keyed
    }

    def run_step(version: int, step_fn: Callable[[Tables], StepResult]) -> None:
        prev_version = max((v for v in snapshots.versions() if v < version), default=-1)
        records, state, shared = step_fn(
            {
                name: snapshots.read(schema, name, prev_version)
                for name, schema in unkeyed.items()
            }
            | {name: table.read(before=version) for name, table in keyed.items()}
        )
        writes = [
            partial(table.upsert, state[name], version) for name, table in keyed.items()
        ]
        if not snapshots.has(version):
            writes.append(
                partial(snapshots.write_tables, {n: state[n] for n in unkeyed}, version)
            )
        if records is not None:
            writes.append(partial(output.commit, records, version, costly=not shared))
        with ExitStack() as stack:
            for df in shared:
                stack.enter_context(cached(df))
            run_concurrently(run.spark, writes)
        output.forward(version)

    # Micro-batches use even versions, reserving the following odd version for the flush step.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as row_count:
            if row_count:
                run_step(2 * batch_id, partial(step, batch_df))

    writer = stream.writeStream.foreachBatch(process_batch)
    read = partial(output.read, output_schema)
    if flush_step is None:
        return StreamJob((run.start(writer),), read)

    def on_caught_up() -> None:
        if (version := snapshots.next_version()) % 2:
            run_step(version, flush_step)

    # Spark replays an interrupted micro-batch, but an interrupted flush must be replayed here.
    latest_version = max(snapshots.next_version(), output.store.next_version()) - 1
    if latest_version > 0 and latest_version % 2:
        run_step(latest_version, flush_step)
    start_query = partial(replace(run, every=None).start, writer)
    return StreamJob(
        (CatchUpScheduler(run.spark, start_query, on_caught_up, run.every),), read
    )
