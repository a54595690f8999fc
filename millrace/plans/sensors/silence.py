"""Inactivity alerts for sensors that have stopped sending records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import to_json_string
from millrace.operators.rows import as_records
from millrace.operators.spans import SPAN_SCHEMA, activity_spans
from millrace.plans.sensors.readings import create_replay_run
from millrace.streaming.carry import StepResult, Tables, carry_sink
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun

ALERTS_TOPIC = "silent-sensors"
ALERT_SCHEMA = (
    "sensor string, last_seen timestamp, active_since timestamp, records bigint"
)


def start_silence_alerts(
    run: StreamRun, timeout_ms: int = 60_000, grace_ms: int = 0
) -> StreamJob:
    """Publish one alert each time a sensor is inactive for longer than ``timeout_ms``.

    Uses log append time at microsecond precision. The watermark is the latest time across all
    sensors minus ``grace_ms``, and older records are dropped. Each alert has the sensor's last-seen
    time and the start time and record count of its activity span. Only active spans are kept in
    state.
    """
    timeout_us = timeout_ms * 1000

    def process_batch(batch: DataFrame, state: Tables) -> StepResult:
        times = batch.unionByName(state["active"], allowMissingColumns=True)
        max_times = F.max("until"), F.greatest(F.max("until"), F.max("time_us"))
        prev_watermark, watermark = times.agg(
            *[ts - grace_ms * 1000 for ts in max_times]
        ).first()
        on_time = (
            batch
            if prev_watermark is None
            else batch.filter(F.col("time_us") >= prev_watermark)
        )
        spans = activity_spans(
            on_time, "sensor", "time_us", timeout_us, state["active"]
        )
        expired = F.col("until") + timeout_us < watermark
        return StepResult(
            _to_alert_records(spans.filter(expired)),
            {"active": spans.filter(~expired)},
            [spans],
        )

    keyed = run.records().dropna(subset="msg_key")
    activity = keyed.select(
        F.col("msg_key").alias("sensor"), F.unix_micros("record_ts").alias("time_us")
    )
    state_schemas = {"active": f"sensor string, {SPAN_SCHEMA}"}
    output = OutputLog(run, ["last_seen", "sensor"])
    return carry_sink(
        activity, run, process_batch, ALERT_SCHEMA, state_schemas, output=output
    )


def sensor_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each period of sensor inactivity longer than one minute."""
    return start_silence_alerts(create_replay_run(spark, data_dir)).finish()


def _to_alert_records(spans: DataFrame) -> DataFrame:
    alerts = spans.select(
        "sensor",
        F.timestamp_micros("until").alias("last_seen"),
        F.timestamp_micros("since").alias("active_since"),
        "records",
    )
    return as_records(
        alerts, ALERTS_TOPIC, F.col("sensor"), to_json_string(F.struct(*alerts.columns))
    )
