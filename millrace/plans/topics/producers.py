"""Monitor producers using the delivery events and metric samples they publish."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite
from millrace.operators.codecs import with_parsed_body
from millrace.operators.logs import latest_by_key
from millrace.operators.windows import WINDOW_START, tumbling, with_watermark
from millrace.sources.tables import TOPIC_LOG, read_topics
from millrace.sources.topics import POSITION_COLUMNS
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import upsert_sink

DELIVERY_EVENTS = ("sent", "acked", "failed")

# Allowlist of client metrics to report.
METRIC_NAMES = (
    "record-queue-time-avg",
    "record-send-rate",
    "records-per-request-avg",
    "request-size-max",
    "network-io-rate",
    "network-io-total",
    "incoming-byte-rate",
    "batch-size-avg",
    "requests-in-flight",
    "request-rate",
    "response-rate",
    "request-latency-avg",
    "request-latency-max",
)


def start_delivery_counts(
    run: StreamRun,
    interval_ms: int = 5_000,
    grace_ms: int | None = None,
    topic: str = "producer-sends",
) -> StreamJob:
    """Maintain counts of sent, acknowledged and failed records per client and interval.

    ``partitions`` lists the partitions with an acknowledgement or failure. Late events are always
    counted unless ``grace_ms`` is set, which closes intervals to bound the job's state.
    """
    event = F.col("event")
    events = with_parsed_body(
        run.records(topic), "event string, `partition` bigint"
    ).select(
        F.col("msg_key").alias("client"),
        F.unix_millis("record_ts").alias("time_ms"),
        "body.*",
    )
    response_partitions = F.collect_set(F.when(event != "sent", F.col("partition")))
    intervals = tumbling(
        with_watermark(
            events.filter(event.isin(*DELIVERY_EVENTS)), "time_ms", grace_ms
        ),
        ["client"],
        "time_ms",
        interval_ms,
        *[F.count_if(event == name).alias(name) for name in DELIVERY_EVENTS],
        F.sort_array(response_partitions).alias("partitions"),
    )
    interval_start = F.timestamp_millis(WINDOW_START).alias("interval_start")
    report = intervals.select("client", interval_start, *DELIVERY_EVENTS, "partitions")
    return upsert_sink(report, run, ["client", "interval_start"])


def get_latest_metrics(
    records: DataFrame, metric_names: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Return the latest finite, non-zero sample per client and listed metric, numbered by metric.

    Row numbers are assigned after deduplicating to one sample per client and metric.
    """
    order_by = ["record_ts", *POSITION_COLUMNS]
    keyed = records.filter(F.col("msg_key").isNotNull())
    group, name, value = (F.col("body")[field] for field in ("group", "name", "value"))
    is_valid = (
        group.isNotNull() & name.isin(*metric_names) & is_finite(value) & (value != 0)
    )
    samples = with_parsed_body(
        keyed, "`group` string, name string, value double"
    ).filter(is_valid)
    samples = samples.select(
        F.col("msg_key").alias("client"),
        F.concat_ws(".", group, name).alias("metric"),
        value.alias("value"),
        *order_by,
    )
    latest = latest_by_key(samples, ["client", "metric"], order_by).drop(
        *POSITION_COLUMNS
    )
    sort_no = F.row_number().over(Window.partitionBy("client").orderBy("metric"))
    return latest.withColumnRenamed("record_ts", "sampled_at").withColumn(
        "sort_no", sort_no
    )


def delivery_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, acknowledged and failed records per producer and five-second interval."""
    return start_delivery_counts(
        StreamRun.over_table(spark, data_dir, TOPIC_LOG)
    ).finish()


def metric_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's latest finite, non-zero value for every allowlisted metric."""
    return get_latest_metrics(
        read_topics(spark, data_dir, TOPIC_LOG, "producer-metrics")
    )
