"""Topic profiling for sizing and partitioning: key distribution, skew and message sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.operators.logs import count_by_key
from millrace.sources.tables import TOPIC_LOG, read_logs
from millrace.sources.topics import PARTITION_KEY
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import ReportCallback, upsert_sink

# Log2 of the HyperLogLog (HLL) register count, giving a standard error of 0.4%.
_SKETCH_BITS = 16

# Tracking this many keys keeps the frequent-items sketch's error below 0.1% of the total count.
_TRACKED_KEYS = 4_000


def start_key_counts(
    run: StreamRun,
    topics: Sequence[str] = ("customers", "prices"),
    report: ReportCallback | None = None,
) -> StreamJob:
    """Count the records per topic and key.

    Each batch upserts the changed counts into the output table and passes all counts to ``report``.
    """
    return upsert_sink(
        count_by_key(run.records(*topics)), run, ["topic", "msg_key"], report
    )


def compute_body_size_stats(records: DataFrame) -> DataFrame:
    """Compute the record count and body size statistics, in UTF-8 bytes, per topic."""
    size = F.octet_length("msg_body").cast("bigint")
    return records.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.count_if(size.isNull()).alias("null_bodies"),
        F.sum(size).alias("total_bytes"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
        F.avg(size).alias("mean_bytes"),
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute record and key counts, load relative to the topic mean, and top key per partition."""
    key, count = F.col("msg_key"), F.col("count")
    sort_key = F.when(key.isNotNull(), F.struct(-count, key))
    key_counts = records.groupBy(*PARTITION_KEY, "msg_key").count()
    mean_load = F.avg(F.sum(count)).over(Window.partitionBy("topic"))
    return key_counts.groupBy(*PARTITION_KEY).agg(
        F.sum(count).alias("records"),
        F.count(key).alias("distinct_keys"),
        (F.sum(count) / mean_load).alias("load_ratio"),
        F.min_by(key, sort_key).alias("top_key"),
        F.max(F.when(key.isNotNull(), count).otherwise(0)).alias("top_key_records"),
    )


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Count keyed records and estimate distinct keys per topic and UTC day.

    A null day marks the topic total. Daily sketches are built once and merged to estimate it.
    """
    day = utc_date(F.unix_millis("record_ts")).alias("record_day")
    # Hash the keys first because the sketch ignores empty strings, which are valid keys.
    sketch = F.hll_sketch_agg(F.xxhash64("msg_key"), _SKETCH_BITS).alias("sketch")
    keyed = records.filter(F.col("msg_key").isNotNull())
    daily_sketches = keyed.groupBy("topic", day).agg(
        F.count("*").alias("records"), sketch
    )
    grouped = daily_sketches.groupingSets(
        [["topic", "record_day"], ["topic"]], "topic", "record_day"
    )
    return grouped.agg(
        F.sum("records").alias("records"),
        _order_independent_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
    )


def estimate_hot_keys(records: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return keys estimated to account for at least ``min_share`` of their topic's keyed records.

    Each task shuffles one fixed-size sketch per topic, regardless of key cardinality.
    """
    max_keys = math.ceil(1 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("msg_key"), F.lit(max_keys), F.lit(_TRACKED_KEYS)
    )
    keyed = records.filter(F.col("msg_key").isNotNull())
    topic_stats = keyed.groupBy("topic").agg(
        F.count("*").alias("topic_records"), top_k.alias("top")
    )
    candidates = topic_stats.select(
        "*", F.inline("top").alias("msg_key", "estimated_records")
    )
    hot_keys = candidates.filter(
        F.col("estimated_records") >= min_share * F.col("topic_records")
    )
    return hot_keys.select("topic", "msg_key", "topic_records", "estimated_records")


def key_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final record count per key for the customer and price topics."""
    return start_key_counts(StreamRun.over_table(spark, data_dir, TOPIC_LOG)).finish()


def message_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean body size for every topic in both logs."""
    return compute_body_size_stats(read_logs(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew for every topic, with the most frequent key in each partition."""
    return compute_partition_skew(read_logs(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key cardinality per topic, for sizing keyed state and compacted topics."""
    return estimate_distinct_keys(read_logs(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for dedicated partitions: all keys with >= 2% of a topic, none below 1%."""
    return estimate_hot_keys(read_logs(spark, data_dir))


def _order_independent_estimate(sketch: Column) -> Column:
    """Self-union the sketch so its estimate depends on its registers, not on insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
