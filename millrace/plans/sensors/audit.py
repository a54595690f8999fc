"""Streaming window aggregation with per-partition lateness and an audit trail of late readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.operators.lateness import (
    CLOCK_SCHEMA,
    is_late,
    advance_partition_clocks,
    with_stream_time,
    with_window_end,
)
from millrace.operators.rows import merge_streams
from millrace.operators.windows import (
    STATISTICS,
    WINDOW_START,
    combine_stats,
    tumbling_stats,
)
from millrace.plans.sensors.readings import (
    DEFAULTS,
    INDOOR,
    OUTDOOR,
    SensorSettings,
    decode_readings,
    to_late_records,
)
from millrace.plans.sensors.windows import (
    STATISTICS_LINE_FORMAT,
    WINDOW_SCHEMA,
    to_window_records,
)
from millrace.sources.topics import LATE, SOURCE_SCHEMA
from millrace.streaming.carry import KeyedState, StepResult, Tables, carry_sink
from millrace.streaming.run import StreamJob, StreamRun

LIVE_WINDOWS_TOPIC = "live-windows"

_SERIES_KEY = ("source_topic", "sensor")
_WINDOW_KEY = (*_SERIES_KEY, WINDOW_START)
_WINDOW_SCHEMA = f"source_topic string, {WINDOW_SCHEMA}"


def start_audited_windows(
    run: StreamRun, settings: SensorSettings = DEFAULTS
) -> StreamJob:
    """Start a windowed aggregation of indoor and outdoor readings, with a side output for late data.

    A reading is late if its partition's stream time has passed the window end plus the grace
    period, so results do not depend on micro-batch boundaries or lagging partitions. Each batch
    publishes its updated windows, and sends its late readings to a separate topic. The job's result
    has one row per topic, sensor and window, with the ``kept`` and ``dropped`` counts and the
    ``mean`` and ``last_ms`` of the on-time readings.
    """

    def process_batch(readings: DataFrame, state: Tables) -> StepResult:
        annotated = with_stream_time(readings, "ts_ms", state["clocks"])
        annotated = with_window_end(annotated, "ts_ms", settings.window_ms).withColumns(
            {"source_topic": F.col("topic"), "late": is_late(settings.grace_ms)}
        )
        on_time = annotated.filter(~F.col("late"))
        batch_stats = tumbling_stats(
            on_time, _SERIES_KEY, "value", "ts_ms", settings.window_ms
        )
        previous_stats = lookup(
            state["windows"], batch_stats.select(*_WINDOW_KEY), *_WINDOW_KEY, how="semi"
        )
        windows = combine_stats(merge_streams(batch_stats, previous_stats), _SERIES_KEY)
        updates = to_window_records(
            windows, LIVE_WINDOWS_TOPIC, STATISTICS_LINE_FORMAT, *STATISTICS
        )
        updates = updates.withColumn(
            "msg_key", F.concat_ws("/", "source_topic", "msg_key")
        )
        window_start = (F.col("window_end_ms") - settings.window_ms).alias(WINDOW_START)
        late_records = to_late_records(
            annotated.filter("late"), "source_topic", "sensor", window_start
        )
        return StepResult(
            updates.unionByName(late_records, allowMissingColumns=True),
            {
                "windows": windows,
                "clocks": advance_partition_clocks(readings, "ts_ms", state["clocks"]),
            },
            shared=[annotated],
        )

    readings = decode_readings(run.records(INDOOR, OUTDOOR), settings)
    state_specs = {
        "windows": KeyedState(_WINDOW_SCHEMA, _WINDOW_KEY),
        "clocks": CLOCK_SCHEMA,
    }
    schema = f"topic string, {SOURCE_SCHEMA}, {_WINDOW_SCHEMA}"
    return carry_sink(readings, run, process_batch, schema, state_specs).viewed(
        _build_audit_report
    )


def _build_audit_report(output: DataFrame) -> DataFrame:
    """Return each window's latest statistics and its count of late readings.

    A window's reading count only increases, so its latest update is the one with the highest count.
    """
    windows = output.groupBy(*_WINDOW_KEY).agg(
        F.coalesce(F.max("readings"), F.lit(0)).alias("kept"),
        F.count_if(F.col("topic") == LATE).alias("dropped"),
        F.max_by("mean", "readings").alias("mean"),
        F.max("last_ms").alias("last_ms"),
    )
    return windows.withColumnRenamed("source_topic", "topic")
