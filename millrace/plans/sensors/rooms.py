"""Room analytics: insulation regression and clustering by temperature profile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.clustering import cluster_points
from millrace.operators.joins import lookup
from millrace.operators.regression import fit_lines
from millrace.operators.windows import tumbling
from millrace.plans.sensors.readings import (
    DEFAULTS,
    INDOOR,
    OUTDOOR,
    decode_readings,
    read_records,
)
from millrace.scratch import materialize_table, new_scratch_path
from millrace.sources.store import Store

_MEAN_COLUMN_TOPICS = {"indoor_mean": INDOOR, "outdoor_mean": OUTDOOR}


def write_insulation_fits(
    readings: DataFrame,
    output: str,
    window_ms: int = DEFAULTS.window_ms,
    min_points: int = 3,
    min_span: float = 1.0,
) -> DataFrame:
    """Fit and store a linear regression of indoor on outdoor temperature for each sensor.

    A steep slope indicates poor insulation. Each data point is a window with readings from both
    topics. Sensors with fewer than ``min_points``, or whose outdoor means span less than
    ``min_span``, are excluded.
    """
    windows = tumbling(
        readings, ["sensor"], "ts_ms", window_ms, *_topic_mean_aggregates()
    )
    points = materialize_table(windows.select("sensor", *_MEAN_COLUMN_TOPICS).dropna())
    fits = fit_lines(points, ["sensor"], x="outdoor_mean", y="indoor_mean")
    valid_fits = fits.filter(
        (F.col("points") >= min_points) & (F.col("x_span") >= min_span)
    )
    coefficients = valid_fits.select("sensor", "points", "slope", "intercept", "rmse")
    return Store(readings.sparkSession, output).replace(coefficients)


def cluster_rooms(readings: DataFrame, output: str, num_clusters: int = 4) -> DataFrame:
    """Cluster sensors by mean indoor and outdoor temperature, and store the centroids.

    Returns each sensor that has both means, with its ``cluster_no`` and that cluster's centroid.
    """
    profiles = readings.groupBy("sensor").agg(*_topic_mean_aggregates()).dropna()
    clustered = cluster_points(profiles, list(_MEAN_COLUMN_TOPICS), num_clusters)
    centroids = clustered.groupBy("cluster_no").agg(
        F.avg("indoor_mean").alias("centre_indoor"),
        F.avg("outdoor_mean").alias("centre_outdoor"),
    )
    return lookup(
        clustered, Store(readings.sparkSession, output).replace(centroids), "cluster_no"
    )


def sensor_insulation_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate how strongly each sensor's indoor temperature depends on outdoor temperature."""
    readings = decode_readings(read_records(spark, data_dir, INDOOR, OUTDOOR))
    return write_insulation_fits(readings, output or new_scratch_path(spark))


def sensor_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group rooms into four clusters so bills can be compared between similar rooms."""
    readings = decode_readings(read_records(spark, data_dir, INDOOR, OUTDOOR))
    return cluster_rooms(readings, output or new_scratch_path(spark))


def _topic_mean_aggregates() -> list[Column]:
    return [
        F.avg(F.when(F.col("topic") == topic, F.col("value"))).alias(name)
        for name, topic in _MEAN_COLUMN_TOPICS.items()
    ]
