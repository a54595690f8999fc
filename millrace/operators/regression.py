"""Simple linear regression per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup


def fit_lines(points: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a least-squares line for each key.

    Returns ``points``, ``x_span``, ``slope``, ``intercept`` and ``rmse``. The RMSE is computed from
    the residuals in a second pass over the input, because deriving it from the variances causes
    catastrophic cancellation for a close fit.
    """
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    coefficients = points.groupBy(*keys).agg(
        slope.alias("slope"), (F.avg(y) - slope * F.avg(x)).alias("intercept")
    )
    residual = F.col(y) - F.col("intercept") - F.col("slope") * F.col(x)
    return (
        lookup(points, coefficients, *keys)
        .groupBy(*keys, "slope", "intercept")
        .agg(
            F.count("*").alias("points"),
            (F.max(x) - F.min(x)).alias("x_span"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )
