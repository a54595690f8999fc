"""Sigma clipping: iteratively remove values that are far from the mean of the remaining values.

Values are pre-aggregated into a distributed histogram per key. A key's retained values always
form an interval, so each pass only aggregates the keys that have not converged and narrows their
bounds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.operators.rows import merge_streams
from millrace.scratch import materialize_table

# Keep values exactly at the threshold, even if floating-point error puts them slightly outside.
_LIMIT_TOLERANCE = 1 + 1e-12


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value: str, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Sigma-clip each key's values at ``num_stddevs`` (at least 1) population standard deviations.

    Returns, per key, the initial count (``readings``), the retained count (``kept``), the number of
    ``passes`` that removed values, and the ``mean``, ``lowest`` and ``highest`` retained value.
    Rows with a null key or value are ignored.
    """
    if num_stddevs < 1:
        raise ValueError(
            "Under one standard deviation, a pass could discard all values."
        )
    values = df.select(*keys, F.col(value).cast("double").alias("value")).dropna()
    histograms = materialize_table(values.groupBy(*keys, "value").count())
    remaining = histograms.withColumn("readings", F.lit(None).cast("bigint"))
    threshold = num_stddevs * _LIMIT_TOLERANCE * F.col("deviation")
    low = F.col("mean") - threshold
    high = F.col("mean") + threshold
    has_outliers = (F.col("lowest") < low) | (F.col("highest") > high)
    converged = []
    for passes in range(max_passes + 1):
        summary = materialize_table(
            _summarize_histograms(remaining, keys).withColumn("passes", F.lit(passes))
        )
        unconverged = summary.filter(has_outliers)
        if passes == max_passes or unconverged.isEmpty():
            break
        converged.append(summary.filter(~has_outliers))
        bound_cols = F.greatest("lowest", low).alias("low"), F.least(
            "highest", high
        ).alias("high")
        bounds = unconverged.select(*keys, "readings", *bound_cols)
        in_bounds = F.col("value").between(F.col("low"), F.col("high"))
        remaining = lookup(histograms, bounds, *keys, how="inner").filter(in_bounds)
    output_cols = "readings", "kept", "passes", "mean", "lowest", "highest"
    return merge_streams(*converged, summary).select(*keys, *output_cols)


def _summarize_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    value, count = F.col("value"), F.col("count")
    means = histograms.groupBy(*keys).agg(
        (F.sum(count * value) / F.sum(count)).alias("mean")
    )
    variance = F.sum(count * (value - F.col("mean")) ** 2) / F.sum(count)
    return (
        lookup(histograms, means, *keys)
        .groupBy(*keys, "readings", "mean")
        .agg(
            F.sum(count).alias("kept"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.sqrt(variance).alias("deviation"),
        )
        .withColumn("readings", F.coalesce("readings", "kept"))
    )
