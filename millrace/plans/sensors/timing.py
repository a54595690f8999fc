"""Event-time assignment and late-data detection for sensor readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.codecs import normalize_time, with_parsed_body
from millrace.operators.lateness import (
    CLOCK_SCHEMA,
    event_time,
    is_late,
    advance_partition_clocks,
    with_stream_time,
    with_window_end,
)
from millrace.plans.sensors.readings import (
    DEFAULTS,
    SensorSettings,
    decode_readings,
    read_records,
    create_replay_run,
)
from millrace.scratch import materialize_table, new_scratch_path
from millrace.sources.store import Store
from millrace.sources.topics import (
    RECORD_ID_COLUMNS,
    SENDING_ORDER,
    SOURCE_SCHEMA,
    with_source,
)
from millrace.streaming.carry import StepResult, Tables, carry_sink
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun

CANDIDATE_GRACES_MS = (0, 1_000, 5_000, 60_000, 3_600_000)


def split_late_readings(
    records: DataFrame, output: str, settings: SensorSettings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Write on-time and late readings to separate partitions, and return both.

    A reading is late if its source partition's stream time had already reached the window end plus
    the grace period. The output partitions are ``arrival=kept`` and ``arrival=late``.
    """
    arrival = F.when(is_late(settings.grace_ms), "late").otherwise("kept")
    classified = _decode_with_stream_time(records, settings).withColumn(
        "arrival", arrival
    )
    written = Store(records.sparkSession, output).replace(classified, "arrival")
    on_time, late = (
        written.filter(F.col("arrival") == status) for status in ("kept", "late")
    )
    return on_time.drop("arrival"), late.drop("arrival")


def compute_grace_losses(
    records: DataFrame,
    grace_periods_ms: Sequence[int] = CANDIDATE_GRACES_MS,
    settings: SensorSettings = DEFAULTS,
) -> DataFrame:
    """Count late readings and affected windows per topic and candidate grace period.

    All candidates are evaluated in a single pass, with one count column each.
    """
    count_cols = {
        grace_ms: f"_late_{index}" for index, grace_ms in enumerate(grace_periods_ms)
    }
    late_counts = [
        F.count_if(is_late(grace)).alias(name) for grace, name in count_cols.items()
    ]
    windows = (
        _decode_with_stream_time(records, settings)
        .groupBy("topic", "sensor", "window_end_ms")
        .agg(F.count("*").alias("readings"), *late_counts)
    )
    loss_metrics = [
        F.struct(
            F.lit(grace_ms).cast("bigint").alias("grace_ms"),
            F.sum("readings").alias("readings"),
            F.sum(name).alias("late"),
            (F.sum(name) / F.sum("readings")).alias("late_share"),
            F.count_if(F.col(name) > 0).alias("windows_hit"),
        )
        for grace_ms, name in count_cols.items()
    ]
    per_topic = windows.groupBy("topic").agg(F.array(*loss_metrics).alias("losses"))
    return per_topic.select("topic", F.inline("losses"))


def start_event_timing(run: StreamRun) -> StreamJob:
    """Assign an event time to each streamed record, as :func:`reading_event_time` does in batch."""

    def process_batch(batch: DataFrame, state: Tables) -> StepResult:
        events = event_time(batch, "own_ms", state["clocks"]).drop("own_ms")
        return StepResult(
            events,
            {"clocks": advance_partition_clocks(batch, "own_ms", state["clocks"])},
        )

    records = _with_body_timestamp(with_source(run.records()))
    schema = f"{SOURCE_SCHEMA}, event_ms bigint, time_source string"
    output = OutputLog(run, SENDING_ORDER)
    return carry_sink(
        records, run, process_batch, schema, {"clocks": CLOCK_SCHEMA}, output=output
    )


def reading_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve event time from the body, falling back to partition stream time or arrival time."""
    records = _with_body_timestamp(read_records(spark, data_dir))
    # Only records without a body timestamp can need the arrival time; null it to shrink the rest.
    arrival_ts = F.when(F.col("own_ms").isNull(), F.col("record_ts")).alias("record_ts")
    times = materialize_table(records.select(*RECORD_ID_COLUMNS, arrival_ts, "own_ms"))
    return event_time(times, "own_ms").select(
        *RECORD_ID_COLUMNS, "event_ms", "time_source"
    )


def reading_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event times assigned by a streaming job that tracks stream time per partition."""
    events = start_event_timing(create_replay_run(spark, data_dir)).finish()
    return events.select("source.*", "event_ms", "time_source")


def reading_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's numeric or array-encoded time to a timestamp."""
    normalized = normalize_time(read_records(spark, data_dir), "timestamp")
    event_ms = F.unix_millis("event_ts").alias("event_ms")
    return normalized.select(*RECORD_ID_COLUMNS, "time_form", "event_ts", event_ms)


def late_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return readings that arrived after their window had closed."""
    _, late = split_late_readings(
        read_records(spark, data_dir), output or new_scratch_path(spark)
    )
    return late.select(
        *RECORD_ID_COLUMNS, "sensor", "ts_ms", "window_end_ms", "stream_time_ms"
    )


def grace_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each candidate grace period would drop, to help choose one."""
    return compute_grace_losses(read_records(spark, data_dir))


def _with_body_timestamp(records: DataFrame) -> DataFrame:
    """Add ``own_ms``: the body's timestamp in epoch milliseconds, null if invalid or negative."""
    body_ts = F.col("body.timestamp")
    valid_ts = F.when(body_ts >= 0, body_ts).alias("own_ms")
    return with_parsed_body(records, "timestamp bigint").select(
        *records.columns, valid_ts
    )


def _decode_with_stream_time(records: DataFrame, settings: SensorSettings) -> DataFrame:
    readings = materialize_table(decode_readings(records, settings))
    return with_window_end(
        with_stream_time(readings, "ts_ms"), "ts_ms", settings.window_ms
    )
