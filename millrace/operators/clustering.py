"""K-means clustering of DataFrame rows."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.scratch import materialize_table
from millrace.session import run_concurrently

# Use extra k-means|| initialisation steps so a few distant outliers cannot dominate the candidates.
_SEEDING_STEPS = 5


def cluster_points(
    df: DataFrame, feature_columns: Sequence[str], n_clusters: int, n_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``cluster_no`` by Euclidean distance over the unscaled ``feature_columns``.

    A single run can converge to a poor local optimum, so ``n_runs`` models are fitted concurrently
    and the one with the lowest cost is used. The result has fewer than ``n_clusters`` clusters only
    if there are fewer distinct points.
    """
    points = materialize_table(df)
    centres = points.select(*feature_columns).distinct().take(n_clusters + 1)
    if len(centres) > n_clusters:
        centres = _fit_best_centres(points, feature_columns, n_clusters, n_runs)
    distances = F.array(
        *[_squared_distance(feature_columns, centre) for centre in sorted(centres)]
    )
    distances = distances.cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumn("cluster_no", nearest_index.cast("int"))


def _fit_best_centres(
    points: DataFrame, feature_columns: Sequence[str], n_clusters: int, n_runs: int
) -> list[list[float]]:
    vectors = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(points)
    estimators = [
        KMeans(k=n_clusters, seed=seed, initSteps=_SEEDING_STEPS)
        for seed in range(n_runs)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _squared_distance(
    feature_columns: Sequence[str], centre: Sequence[float]
) -> Column:
    return reduce(
        add,
        [(F.col(name) - value) ** 2 for name, value in zip(feature_columns, centre)],
    )
