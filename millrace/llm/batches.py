"""Helpers for passing texts to Python UDFs in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.frames import text_bytes
from millrace.llm.words import MAX_TEXTS

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Process texts in chunks small enough for their arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of a batch of about ``chunk_bytes`` each, never splitting a single text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + chunk_bytes))
        end = min(end, start + MAX_TEXTS, len(texts))
        yield slice(start, end)
        start = end


def apply_text_udf(
    func: Callable[..., Sequence], schema: str, *extra_cols: Column
) -> dict[str, Column]:
    """Compute all columns of ``schema`` with a single call to ``func`` per chunk of texts.

    ``func`` receives the texts as a list of bytes, followed by one Arrow array for each of
    ``extra_cols``, and returns one sequence of values per output column.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    @F.arrow_udf(struct_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in pieces(columns[0]):
            texts, *extra_arrays = (column[chunk] for column in columns)
            values = func(texts.to_pylist(), *extra_arrays)
            arrays = [
                pa.array(value, field.type) for value, field in zip(values, fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    result = process_batch(text_bytes(), *extra_cols)
    return {name: result[name] for name in struct_type.names}
