"""Changelog feeds with one record per update to a running aggregate.

Update output mode only emits an aggregate's value at the end of each micro-batch. These feeds also
emit every intermediate value, and downstream jobs can stream them as they are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.windows import (
    STATISTICS,
    combine_stats,
    split_closed_windows,
    running_stats,
    single_row_stats,
)
from millrace.plans.sensors.readings import (
    DEFAULTS,
    INDOOR,
    SensorSettings,
    decode_readings,
    create_replay_run,
)
from millrace.plans.sensors.windows import (
    STATISTICS_LINE_FORMAT,
    WINDOW_SCHEMA,
    to_window_records,
)
from millrace.plans.words.counts import start_running_word_count
from millrace.sources.tables import TOPIC_LOG
from millrace.sources.topics import POSITION_COLUMNS, RECORD_SCHEMA
from millrace.streaming.carry import StepResult, Tables, carry_sink
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun

UPDATES_TOPIC = "window-updates"

_UPDATE_SCHEMA = f"{RECORD_SCHEMA}, {WINDOW_SCHEMA}"


def start_window_updates(
    run: StreamRun, settings: SensorSettings = DEFAULTS
) -> StreamJob:
    """Publish updated window statistics after each indoor reading, in arrival order.

    Follows watermark semantics: a window closes once the maximum event time of earlier batches
    reaches the window end plus the grace period.
    """

    def process_batch(readings: DataFrame, state: Tables) -> StepResult:
        watermark = state["open"].agg(F.max("last_ms") - settings.grace_ms).first()[0]
        row_stats = single_row_stats(readings, "value", "ts_ms", settings.window_ms)
        # State rows have null arrival times and log positions, so they sort before new readings.
        partial_stats = row_stats.unionByName(state["open"], allowMissingColumns=True)
        _, partial_stats = split_closed_windows(
            partial_stats, settings.window_ms, watermark
        )
        cumulative = running_stats(
            partial_stats, ["sensor"], ["record_ts", *POSITION_COLUMNS]
        )
        updates = cumulative.dropna(subset="record_ts")
        return StepResult(
            to_window_records(
                updates, UPDATES_TOPIC, STATISTICS_LINE_FORMAT, *STATISTICS
            ),
            {"open": combine_stats(partial_stats, ["sensor"])},
        )

    readings = decode_readings(run.records(INDOOR), settings, "record_ts")
    output = OutputLog(run, ["record_ts", "readings"])
    return carry_sink(
        readings,
        run,
        process_batch,
        _UPDATE_SCHEMA,
        {"open": WINDOW_SCHEMA},
        output=output,
    )


def aggregate_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update to the word counts and indoor window statistics, numbered per key."""
    word_job = start_running_word_count(
        StreamRun.over_table(spark, data_dir, TOPIC_LOG)
    )
    window_job = start_window_updates(create_replay_run(spark, data_dir))
    word_job.alongside(window_job).finish()
    return _with_update_numbers(word_job.read(), "count_so_far").union(
        _with_update_numbers(window_job.read(), "readings")
    )


def _with_update_numbers(updates: DataFrame, count_col: str) -> DataFrame:
    update_no = F.col(count_col).alias("update_no")
    return updates.select("topic", "msg_key", update_no, "record_ts", "msg_body")
