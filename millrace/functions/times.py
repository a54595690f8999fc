"""Time arithmetic in UTC, independent of the session's time zone."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Valid ranges for year, month, day, hour, minute, second and nanosecond in a date-time list.
_TIME_LIST_BOUNDS = (
    (1, 9999),
    (1, 12),
    (1, 31),
    (0, 23),
    (0, 59),
    (0, 59),
    (0, 999_999_999),
)
_MIN_TIME_LIST_LENGTH = 5


class UtcDateTimeParts(NamedTuple):
    """The UTC date and time components of a timestamp."""

    date: Column
    hour: Column
    minute: Column
    second: Column
    nanosecond: Column


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def window_start(epoch_ms: Column, size_ms: int) -> Column:
    """Return the start of the epoch-aligned ``size_ms`` tumbling window containing ``epoch_ms``."""
    return F.try_subtract(epoch_ms, F.pmod(epoch_ms, F.lit(size_ms)))


def shift_epoch_ms(epoch_ms: Column, offset_ms: int) -> Column:
    """Return ``epoch_ms + offset_ms``; null on overflow, so a bad timestamp cannot fail the job."""
    return F.try_add(epoch_ms, F.lit(offset_ms))


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def utc_datetime_parts(instant: Column) -> UtcDateTimeParts:
    """Split a timestamp into its UTC date and time of day."""
    micros = F.pmod(F.unix_micros(instant), F.lit(DAY_MS * 1000))
    return UtcDateTimeParts(
        date=utc_date(F.unix_millis(instant)),
        hour=floor_div(micros, HOUR_MS * 1000),
        minute=floor_div(micros, 60_000_000) % 60,
        second=floor_div(micros, 1_000_000) % 60,
        nanosecond=micros % 1_000_000 * 1000,
    )


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(
        F.when(epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), epoch_ms)
    )


def to_time_list(instant: Column) -> Column:
    """Convert a timestamp to ``[year, month, day, hour, minute, second, nanosecond]`` in UTC.

    The nanosecond is omitted if it is zero, and the second is omitted if both are zero.
    """
    utc = utc_datetime_parts(instant)
    parts = F.array(F.year(utc.date), F.month(utc.date), F.day(utc.date), *utc[1:])
    length = (
        F.when(utc.nanosecond != 0, 7)
        .when(utc.second != 0, 6)
        .otherwise(_MIN_TIME_LIST_LENGTH)
    )
    return F.when(instant.isNotNull(), F.slice(parts, 1, length))


def from_time_list(parts: Column) -> Column:
    """Invert :func:`to_time_list`, truncating to microseconds; null for an invalid date or time."""
    validated_parts = []
    for index, (lower, upper) in enumerate(_TIME_LIST_BOUNDS):
        part = F.when(F.size(parts) > index, F.get(parts, index)).otherwise(0)
        validated_parts.append(F.when(part.between(lower, upper), part).cast("int"))
    *datetime_parts, nanosecond = validated_parts
    instant = F.try_make_timestamp(*datetime_parts, F.lit("UTC"))
    return F.when(
        F.size(parts).between(_MIN_TIME_LIST_LENGTH, len(_TIME_LIST_BOUNDS)),
        F.timestamp_micros(F.unix_micros(instant) + floor_div(nanosecond, 1000)),
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC on ``date``."""
    return F.timestamp_millis(F.unix_date(date).cast("bigint") * DAY_MS)


def format_utc_date(instant: Column, pattern: str) -> Column:
    """Format a timestamp's UTC date in English using a ``date_format`` pattern."""
    return F.date_format(utc_datetime_parts(instant).date, pattern)


def format_utc_time(instant: Column) -> Column:
    """Format a timestamp's UTC time of day as ``HH:mm:ss``."""
    utc = utc_datetime_parts(instant)
    fields = utc.hour, utc.minute, utc.second
    parts = [F.lpad(field.cast("string"), 2, "0") for field in fields]
    return F.when(instant.isNotNull(), F.concat_ws(":", *parts))
