"""The 32-bit hashes that message producers use to assign partitions.

Spark's built-in ``hash`` is Murmur3, which would route records to different partitions than
consumers expect.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_LOW_32_BITS = 0xFFFFFFFF
_SIGN_BIT = 0x80000000

# The MurmurHash2 multiplier and the seed used by messaging clients.
_MURMUR_MULTIPLIER = np.uint32(0x5BD1E995)
_MURMUR_SEED = np.uint32(0x9747B28C)


def string_hash(text: Column) -> Column:
    """Compute Java's signed ``String.hashCode``: ``31 * h + unit`` over the UTF-16 code units.

    Uses 64-bit arithmetic and masks after each step to wrap around without an overflow error.
    """
    code_units = F.regexp_extract_all(
        F.hex(F.encode(text, "UTF-16BE")), F.lit("...."), 0
    )
    unsigned_hash = F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, unit: (acc * 31 + F.conv(unit, 16, 10).cast("bigint")).bitwiseAND(
            _LOW_32_BITS
        ),
    )
    return unsigned_hash.bitwiseXOR(_SIGN_BIT) - _SIGN_BIT


def murmur2(text: Column) -> Column:
    """Compute the unsigned 32-bit MurmurHash2 of the UTF-8 bytes of ``text``.

    Spark evaluates higher-order array functions in interpreted mode, so a vectorized Arrow UDF is
    about ten times faster.
    """
    return F.arrow_udf(_murmur2_batch, LongType())(text.cast("binary"))


def _murmur2_batch(texts: pa.Array) -> pa.Array:
    """Hash a batch of texts, consuming one 4-byte block of every unfinished text per iteration."""
    data = texts.fill_null(b"").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = data.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        data.offset : data.offset + len(data) + 1
    ]
    padded = data_buffer.to_pybytes() + bytes(4)
    blocks = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)

    lengths = np.diff(offsets)
    state = lengths.astype(np.uint32) ^ _MURMUR_SEED
    active_rows, pos = np.flatnonzero(lengths >= 4), 0
    while len(active_rows):
        block = (
            _xor_shift(blocks[offsets[active_rows] + pos] * _MURMUR_MULTIPLIER, 24)
            * _MURMUR_MULTIPLIER
        )
        state[active_rows] = state[active_rows] * _MURMUR_MULTIPLIER ^ block
        pos += 4
        active_rows = active_rows[lengths[active_rows] >= pos + 4]

    tail_lengths = (lengths % 4).astype(np.uint32)
    tail = blocks[offsets[1:] - tail_lengths] & ((1 << 8 * tail_lengths) - 1)
    state = np.where(tail_lengths > 0, (state ^ tail) * _MURMUR_MULTIPLIER, state)
    hashes = _xor_shift(_xor_shift(state, 13) * _MURMUR_MULTIPLIER, 15)
    return pa.array(
        hashes.astype(np.int64), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def _xor_shift(values: np.ndarray, bits: int) -> np.ndarray:
    return values ^ (values >> bits)
