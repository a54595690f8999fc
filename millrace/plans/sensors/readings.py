"""Reading schemas, decoders and settings shared by all sensor jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import to_json_string
from millrace.functions.numbers import strictly_between
from millrace.operators.codecs import with_parsed_body
from millrace.sources.tables import TEMPERATURE_LOG, read_topics
from millrace.sources.topics import RECORD_ID_COLUMNS, LATE
from millrace.streaming.run import StreamRun

INDOOR = "temperature"
OUTDOOR = "external-temperature"

MEASUREMENT_SCHEMA = "value double, timestamp bigint"
IDENTITY_SCHEMA = "id string, sensorId string"
READING_SCHEMA = f"{IDENTITY_SCHEMA}, {MEASUREMENT_SCHEMA}"


@dataclass(frozen=True)
class SensorSettings:
    """Settings for filtering, windowing and joining readings.

    ``low`` and ``high`` are exclusive bounds on valid values, in degrees Celsius. ``window_ms`` is
    the tumbling window size and ``grace_ms`` is the grace period for late readings. Indoor and
    outdoor timestamps match if they are at most ``within_ms`` apart.
    """

    low: float = -15.0
    high: float = 60.0
    window_ms: int = 5_000
    grace_ms: int = 0
    within_ms: int = 1_000


DEFAULTS = SensorSettings()


def decode_readings(
    records: DataFrame, settings: SensorSettings = DEFAULTS, *extra_cols: str
) -> DataFrame:
    """Decode records that have a key, an in-range value and a timestamp in epoch milliseconds.

    Returns the record ID columns, ``sensor``, ``value``, ``ts_ms`` and any ``extra_cols``.
    """
    parsed = with_parsed_body(
        records.filter(F.col("msg_key").isNotNull()), MEASUREMENT_SCHEMA
    )
    return _select_measurements(parsed, *extra_cols).filter(_is_valid_reading(settings))


def decode_with_rejects(
    records: DataFrame, settings: SensorSettings = DEFAULTS
) -> DataFrame:
    """Decode like :func:`decode_readings`, but also keep records that do not match the schema.

    Each body is parsed once. ``reject`` is a struct of ``msg_body`` for malformed records and null
    otherwise.
    """
    reject = F.when(~F.col("decoded"), F.struct("msg_body")).alias("reject")
    rows = _select_measurements(with_parsed_body(records, MEASUREMENT_SCHEMA), reject)
    return rows.filter(_is_valid_reading(settings) | F.col("reject").isNotNull())


def to_late_records(readings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert readings to records for the late-data topic, each with its ``source``."""
    return readings.select(
        F.lit(LATE).alias("topic"),
        F.col("sensor").alias("msg_key"),
        to_json_string(F.struct("value", F.col("ts_ms").alias("timestamp"))).alias(
            "msg_body"
        ),
        F.struct(*RECORD_ID_COLUMNS).alias("source"),
        *extra_cols,
    )


def read_records(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read ``topics`` (all by default) from the temperature log in ``data_dir``."""
    return read_topics(spark, data_dir, TEMPERATURE_LOG, *topics)


def create_replay_run(spark: SparkSession, data_dir: str) -> StreamRun:
    """Create a one-off run that replays the temperature log in ``data_dir`` as a stream."""
    return StreamRun.over_table(spark, data_dir, TEMPERATURE_LOG)


def _select_measurements(parsed: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return parsed.select(
        *RECORD_ID_COLUMNS,
        F.col("msg_key").alias("sensor"),
        F.col("body.value").alias("value"),
        F.col("body.timestamp").alias("ts_ms"),
        *extra_cols,
    )


def _is_valid_reading(settings: SensorSettings) -> Column:
    in_range = strictly_between(F.col("value"), settings.low, settings.high)
    return F.col("sensor").isNotNull() & F.col("ts_ms").isNotNull() & in_range
