"""Reports that help find faulty devices: data quality, outliers and value distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import strictly_between
from millrace.functions.times import HOUR_MS
from millrace.operators.codecs import with_parsed_body
from millrace.operators.outliers import clip_outliers
from millrace.operators.rows import branch
from millrace.operators.windows import WINDOW_START, tumbling
from millrace.plans.sensors.readings import (
    DEFAULTS,
    MEASUREMENT_SCHEMA,
    SensorSettings,
    decode_readings,
    read_records,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summarize_record_quality(
    records: DataFrame, settings: SensorSettings = DEFAULTS
) -> DataFrame:
    """Count usable, duplicate and invalid records (by first failed check) per topic and sensor.

    Identical message bodies are grouped before parsing, which also yields the duplicate count.
    """
    body_counts = records.groupBy(
        "topic", F.col("msg_key").alias("sensor"), "msg_body"
    ).count()
    value = F.col("body.value")
    record_count = F.col("count")
    checks = {
        "undecodable": ~F.col("is_object"),
        "no_value": value.isNull(),
        "out_of_range": ~strictly_between(value, settings.low, settings.high),
        "no_time": F.col("body.timestamp").isNull(),
    }
    classified = branch(
        with_parsed_body(body_counts, MEASUREMENT_SCHEMA), checks, default="usable"
    )
    status_counts = [
        F.sum(F.when(F.col("branch") == status, record_count).otherwise(0)).alias(
            status
        )
        for status in [*checks, "usable"]
    ]
    duplicate_count = F.when(F.col("msg_body").isNotNull(), record_count - 1).otherwise(
        0
    )
    return classified.groupBy("topic", "sensor").agg(
        F.sum(record_count).alias("records"),
        *status_counts,
        F.sum(duplicate_count).alias("resent"),
    )


def hourly_quantiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute approximate quantiles of the values per topic and hour, using mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy).alias(
        "estimates"
    )
    reading_count = F.count("*").alias("readings")
    hourly_stats = tumbling(
        readings, ["topic"], "ts_ms", HOUR_MS, reading_count, estimates
    )
    return hourly_stats.select(
        "topic",
        F.col(WINDOW_START).alias("hour_start_ms"),
        "readings",
        *[
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(quantiles)
        ],
    )


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's invalid records by failure reason, along with its duplicate count."""
    return summarize_record_quality(read_records(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of indoor and outdoor temperatures across all sensors."""
    return hourly_quantiles(decode_readings(read_records(spark, data_dir)))


def sensor_outlier_clipping(
    spark: SparkSession,
    data_dir: str,
    num_stddevs: float = 3.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Estimate each sensor's plausible range by sigma clipping outliers that pass the fixed range check."""
    readings = decode_readings(read_records(spark, data_dir))
    clipped = clip_outliers(
        readings, ["topic", "sensor"], "value", num_stddevs, max_iterations
    )
    return clipped.withColumnRenamed("passes", "rounds")
