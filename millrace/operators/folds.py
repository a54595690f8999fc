"""User-defined ordered folds, for logic that built-in aggregates cannot express."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.times import window_start
from millrace.operators.windows import WINDOW_START
from millrace.schemas import Schema, as_struct

_PREVIOUS_STATE_COLUMN = "_earlier"
_RESULTS_PER_BATCH = 10_000


class Fold(NamedTuple):
    """A fold that applies ``state = step(state, *values)`` from the initial state ``start``.

    States follow ``state_schema``. Each step receives the next chunk of a group's rows, as one
    Arrow array per column in ``values``.
    """

    values: Sequence[str]
    start: tuple
    step: Callable[..., tuple]
    state_schema: Schema


def make_rowwise_step(step: Callable[..., tuple]) -> Callable[..., tuple]:
    """Adapt a per-row step function to the Arrow arrays that a :class:`Fold` step receives."""

    def batch_step(state: tuple, *columns: pa.Array) -> tuple:
        for row in zip(*[column.to_pylist() for column in columns]):
            state = step(state, *row)
        return state

    return batch_step


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    window: tuple[str, int] | None = None,
    previous_states: DataFrame | None = None,
) -> DataFrame:
    """Fold each key's rows, sorted by ``order_by``, and return the keys and final state.

    ``window`` is an epoch-millisecond column name and a window size. If set, each tumbling window
    of a key is folded separately. Pass an earlier result as ``previous_states`` to resume from it.

    Arbitrary steps do not support partial aggregation, so each group is folded by one task. Spark
    sorts the rows, spilling as needed, and only one state is held at a time, so memory does not
    grow with group size. Windowing spreads a hot key across tasks. If partial states can be merged,
    use an aggregate or :func:`millrace.operators.ordered.with_running_columns` instead.
    """
    if window:
        time_column, size_ms = window
        df = df.withColumn(WINDOW_START, window_start(F.col(time_column), size_ms))
        keys = [*keys, WINDOW_START]
    state_schema = as_struct(fold.state_schema)
    rows = df.withColumn(_PREVIOUS_STATE_COLUMN, F.lit(None).cast(state_schema))
    if previous_states is not None:
        state_rows = previous_states.select(
            *keys, F.struct(*state_schema.names).alias(_PREVIOUS_STATE_COLUMN)
        )
        rows = rows.unionByName(state_rows, allowMissingColumns=True)
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(
        *keys, F.isnull(_PREVIOUS_STATE_COLUMN), *order_by
    )
    output_schema = as_struct(df.select(*keys).schema, state_schema)
    arrow_schema = to_arrow_schema(output_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        final_states = _iter_final_states(batches, keys, fold)
        while chunk := list(islice(final_states, _RESULTS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    required_columns = dict.fromkeys([*keys, *fold.values, _PREVIOUS_STATE_COLUMN])
    return sorted_rows.select(*required_columns).mapInArrow(
        fold_partition, output_schema
    )


def _iter_final_states(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], fold: Fold
) -> Iterator[tuple]:
    """Yield each group's key and final state. A group may span multiple batches."""
    key = state = None
    for batch in batches:
        for start, end in pairwise(_group_bounds(batch, keys)):
            next_key = tuple(batch[name][start].as_py() for name in keys)
            if next_key != key:
                if key is not None:
                    yield (*key, *state)
                key, state = next_key, fold.start
            if (previous_state := batch[_PREVIOUS_STATE_COLUMN][start]).is_valid:
                state, start = tuple(previous_state.as_py().values()), start + 1
            if start < end:
                state = fold.step(
                    state, *[batch[name][start:end] for name in fold.values]
                )
    if key is not None:
        yield (*key, *state)


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    run_ends = [pc.run_end_encode(batch[name]).run_ends.to_pylist() for name in keys]
    return sorted({0}.union(*run_ends))
