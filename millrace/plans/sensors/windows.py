"""Per-sensor tumbling window statistics, published as formatted text lines.

The running jobs republish a window on every update. The final-result jobs publish it once.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import shift_epoch_ms
from millrace.operators.lateness import (
    CLOCK_SCHEMA,
    drop_late,
    advance_partition_clocks,
)
from millrace.operators.rows import as_records, format_report
from millrace.operators.windows import (
    EVENT_TIME,
    STATISTICS,
    STATISTICS_SCHEMA,
    WINDOW_START,
    combine_stats,
    split_closed_windows,
    has_ended,
    tumbling_average,
    tumbling_count,
    tumbling_stats,
    with_watermark,
)
from millrace.plans.sensors.readings import (
    DEFAULTS,
    INDOOR,
    OUTDOOR,
    SensorSettings,
    decode_readings,
    create_replay_run,
)
from millrace.sources.topics import filter_topics, topic_or_quarantine
from millrace.streaming.carry import StepResult, Tables, carry_sink
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import changelog_sink, results_sink

WINDOW_KEY = ("sensor", WINDOW_START)
WINDOW_SCHEMA = f"sensor string, {WINDOW_START} bigint, {STATISTICS_SCHEMA}"
AVERAGE_SETTINGS = replace(DEFAULTS, high=50.0)

COUNTS_TOPIC = "window-counts"
AVERAGES_TOPIC = "window-averages"
STATISTICS_TOPIC = "window-statistics"
FINAL_TOPIC = "final-window-statistics"

# Output line formats. Downstream consumers depend on these.
COUNT_LINE_FORMAT = "Temp: %5d"
AVERAGE_LINE_FORMAT = "count:%4d, sum:%10.5f, average:%8.5f"
STATISTICS_LINE_FORMAT = (
    "Count:%3d, Sum:%10.5f, Avg:%9.5f,  Min:%9.5f,  Max:%9.5f, Time: %d"
)
LABELLED_LINE_FORMAT = f"%s -> {STATISTICS_LINE_FORMAT}"


def to_window_records(
    windows: DataFrame, topic: Column | str, template: str, *columns: str
) -> DataFrame:
    """Convert windows to ``topic`` records keyed by ``sensor@start``, with a formatted body."""
    lines = format_report(windows.drop(EVENT_TIME), template, *columns)
    return as_records(lines, topic, F.concat_ws("@", *WINDOW_KEY), F.col("line")).drop(
        "line"
    )


def start_window_counts(
    run: StreamRun, settings: SensorSettings = DEFAULTS
) -> StreamJob:
    """Count indoor readings per sensor and window, and publish updates."""
    counts = tumbling_count(
        _read_indoor_stream(run, settings), ["sensor"], "ts_ms", settings.window_ms
    )
    records = to_window_records(counts, COUNTS_TOPIC, COUNT_LINE_FORMAT, "readings")
    return changelog_sink(records, run, WINDOW_KEY)


def start_window_averages(
    run: StreamRun, settings: SensorSettings = AVERAGE_SETTINGS
) -> StreamJob:
    """Compute the count, sum and mean of each indoor window, and publish updates."""
    readings = _read_indoor_stream(run, settings)
    means = tumbling_average(readings, ["sensor"], "value", "ts_ms", settings.window_ms)
    records = to_window_records(
        means, AVERAGES_TOPIC, AVERAGE_LINE_FORMAT, "readings", "total", "mean"
    )
    return changelog_sink(records, run, WINDOW_KEY)


def start_window_stats(
    run: StreamRun, settings: SensorSettings = DEFAULTS
) -> StreamJob:
    """Compute the full statistics of each indoor window, and publish updates."""
    stats = tumbling_stats(
        _read_indoor_stream(run, settings),
        ["sensor"],
        "value",
        "ts_ms",
        settings.window_ms,
    )
    records = to_window_records(
        stats, STATISTICS_TOPIC, STATISTICS_LINE_FORMAT, *STATISTICS
    )
    return changelog_sink(records, run, WINDOW_KEY)


def start_labelled_window_stats(
    run: StreamRun, settings: SensorSettings = DEFAULTS
) -> StreamJob:
    """Publish each labelled indoor and outdoor window once, when the shared watermark passes it."""
    label = F.when(F.col("topic") == INDOOR, "INTERNAL").otherwise("EXTERNAL")
    labelled = decode_readings(run.records(INDOOR, OUTDOOR), settings).withColumn(
        "label", label
    )
    readings = with_watermark(labelled, "ts_ms", settings.grace_ms)
    stats = tumbling_stats(
        readings, ["label", "sensor"], "value", "ts_ms", settings.window_ms
    )
    records = to_window_records(
        stats, FINAL_TOPIC, LABELLED_LINE_FORMAT, "label", *STATISTICS
    )
    return results_sink(records, run)


def start_final_window_stats(
    run: StreamRun, settings: SensorSettings = DEFAULTS
) -> StreamJob:
    """Publish each indoor window once, dropping readings that were late within their partition.

    Lateness is evaluated per record. Windows are published whenever the job catches up with its
    source, so results do not depend on micro-batch boundaries. At that point, a window closes if
    any reading has passed its end plus the grace period, so lagging or idle partitions never
    delay output. If a lagging partition later delivers more readings for a published window, their
    partial aggregate is quarantined instead of updating the window.
    """
    finalizer = _WindowFinalizer(settings)
    job = carry_sink(
        decode_readings(run.records(INDOOR), settings),
        run,
        finalizer.take_batch,
        f"topic string, {WINDOW_SCHEMA}",
        finalizer.carried_schemas,
        finalizer.close,
    )
    return job.viewed(lambda output: filter_topics(output, FINAL_TOPIC).drop("topic"))


def window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count of indoor readings per sensor and five-second window."""
    counts = start_window_counts(create_replay_run(spark, data_dir)).finish()
    return counts.select(*WINDOW_KEY, "readings", F.col("msg_body").alias("line"))


def window_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count, sum and mean per indoor window, for values below 50 degrees."""
    means = start_window_averages(create_replay_run(spark, data_dir)).finish()
    return means.select(*WINDOW_KEY, "readings", "total", "mean")


def window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest statistics per indoor window, including the most recent window."""
    return (
        start_window_stats(create_replay_run(spark, data_dir))
        .finish()
        .select(*WINDOW_KEY, *STATISTICS)
    )


def labelled_window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for every closed window, labelled as indoor or outdoor."""
    closed_windows = start_labelled_window_stats(
        create_replay_run(spark, data_dir)
    ).finish()
    return closed_windows.select("label", *WINDOW_KEY, *STATISTICS)


def final_window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for every closed indoor window, with no grace period for late readings."""
    return start_final_window_stats(create_replay_run(spark, data_dir)).finish()


def _read_indoor_stream(run: StreamRun, settings: SensorSettings) -> DataFrame:
    readings = decode_readings(run.records(INDOOR), settings)
    return with_watermark(readings, "ts_ms", settings.grace_ms)


class _WindowFinalizer:
    """Stateful processing callbacks for :func:`start_final_window_stats`."""

    carried_schemas = {
        "clocks": CLOCK_SCHEMA,
        "open": WINDOW_SCHEMA,
        "closed": "up_to_ms bigint",
    }

    def __init__(self, settings: SensorSettings):
        self._size_ms = settings.window_ms
        self._grace_ms = settings.grace_ms

    def take_batch(self, readings: DataFrame, state: Tables) -> StepResult:
        on_time = drop_late(
            readings, "ts_ms", self._size_ms, self._grace_ms, state["clocks"]
        )
        batch_stats = tumbling_stats(
            on_time, ["sensor"], "value", "ts_ms", self._size_ms
        )
        windows = combine_stats(batch_stats.unionByName(state["open"]), ["sensor"])
        clocks = advance_partition_clocks(readings, "ts_ms", state["clocks"])
        return StepResult(None, {**state, "clocks": clocks, "open": windows})

    def close(self, state: Tables) -> StepResult:
        progress = state["clocks"].unionByName(
            state["closed"], allowMissingColumns=True
        )
        watermark = F.greatest(
            shift_epoch_ms(F.max("clock_ms"), -self._grace_ms), F.max("up_to_ms")
        )
        prev_watermark_ms, watermark_ms = progress.agg(
            F.max("up_to_ms"), watermark
        ).first()
        closed_windows, open_windows = split_closed_windows(
            state["open"], self._size_ms, watermark_ms
        )
        topic = topic_or_quarantine(
            ~has_ended(self._size_ms, prev_watermark_ms), FINAL_TOPIC
        )
        return StepResult(
            to_window_records(
                closed_windows, topic, STATISTICS_LINE_FORMAT, *STATISTICS
            ),
            {
                **state,
                "open": open_windows,
                "closed": progress.agg(watermark.alias("up_to_ms")),
            },
        )
