"""Sessionization: group each key's events into activity spans separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import floor_div

SPAN_SCHEMA = "since bigint, until bigint, records bigint"


def activity_spans(
    df: DataFrame, key: str, time: str, gap: int, prior_spans: DataFrame | None = None
) -> DataFrame:
    """Return each key's spans with their first and last ``time``, merged with any ``prior_spans``.

    Only inactivity longer than ``gap`` ends a span, so rows in a gap-sized time bucket always share
    one. They are therefore pre-aggregated to one row per key and bucket before the shuffle, which
    bounds the task input even for a hot key.
    """
    buckets = df.groupBy(key, floor_div(F.col(time), gap + 1).alias("_period")).agg(
        F.min(time).alias("since"),
        F.max(time).alias("until"),
        F.count("*").alias("records"),
    )
    partial_spans = buckets.drop("_period")
    partial_spans = (
        partial_spans if prior_spans is None else partial_spans.unionByName(prior_spans)
    )
    key_window = Window.partitionBy(key).orderBy("since")
    max_prior_end = F.max("until").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_spans.withColumn("_starts", F.col("since") - max_prior_end > gap)
    numbered = flagged.withColumn("_span", F.count_if("_starts").over(key_window))
    spans = numbered.groupBy(key, "_span").agg(
        F.min("since").alias("since"),
        F.max("until").alias("until"),
        F.sum("records").alias("records"),
    )
    return spans.drop("_span")
