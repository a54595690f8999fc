"""Offer price prediction using ridge regression on historical log prices.

Age, mileage, drivetrain and brand affect price multiplicatively, so they are additive in log space.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import clamp, is_finite
from millrace.scratch import new_scratch_path
from millrace.sources.store import Store
from millrace.sources.tables import read_tables

TEST_SPLIT_START = "2023-11-01T00:00:00Z"

_CATEGORICAL_FEATURES = ("model_id", "brand_id", "category", "engine", "transmission")
_NUMERIC_FEATURES = ("years", "distance", "log_distance")

# Feature hashing fixes the model size regardless of cardinality and allows a single-pass fit.
_NUM_FEATURES = 1 << 10

# Strength of the L2 penalty on each coefficient, as an equivalent number of training rows.
_REGULARIZATION_WEIGHT = 1.0

# Clamping log predictions to this bound keeps exp() finite and positive.
_LOG_BOUND = 700.0

_log = logging.getLogger(__name__)


def with_features(offers: DataFrame, models: DataFrame) -> DataFrame:
    """Add the feature columns to offers. ``brand_id`` is null for unknown vehicle models."""
    return offers.join(
        models.select("model_id", "brand_id"), "model_id", "left"
    ).withColumns(
        {
            "years": F.col("build_year") - 2000.0,
            "distance": F.col("mileage") / 10_000,
            "log_distance": F.log1p("mileage"),
        }
    )


def train_price_model(training_data: DataFrame, store: Store) -> str:
    """Fit the model on featurized offers, save it to ``store`` and return its path."""
    model = _build_pipeline(training_data.count()).fit(
        training_data.withColumn("label", F.log("price"))
    )
    version = store.next_version()
    with store.transaction(version) as staging:
        model.save(f"{staging}/pipeline")
    return store.folder(version, "pipeline")


def predict_prices(offers: DataFrame, model_path: str) -> DataFrame:
    """Score featurized offers with a saved model, adding ``predicted_price``."""
    predictions = PipelineModel.load(model_path).transform(offers)
    price = F.exp(clamp(F.col("prediction"), -_LOG_BOUND, _LOG_BOUND))
    return predictions.select(*offers.columns, price.alias("predicted_price"))


def log_rmse() -> Column:
    """Return an aggregate expression for the RMSE between predicted and actual log prices."""
    return F.sqrt(F.avg((F.log("predicted_price") - F.log("price")) ** 2))


def train_and_predict_prices(
    offers: DataFrame,
    models: DataFrame,
    output: str,
    test_split_start: str = TEST_SPLIT_START,
) -> DataFrame:
    """Train on valid offers created before ``test_split_start``, then score all valid offers.

    Writes the ``model``, the predicted ``prices`` and the train and test ``errors`` to ``output``.
    """
    spark, price = offers.sparkSession, F.col("price")
    is_valid = (
        is_finite(price)
        & (price > 0)
        & (F.col("mileage") > 0)
        & (F.col("build_year") >= 1900)
    )
    is_test = F.col("created") >= F.to_timestamp(F.lit(test_split_start))
    dataset = with_features(offers.filter(is_valid), models)
    dataset = dataset.withColumn("split", F.when(is_test, "test").otherwise("train"))
    model_path = train_price_model(
        dataset.filter("split = 'train'"), Store(spark, f"{output}/model")
    )
    predictions = predict_prices(dataset, model_path).select(
        "offer_id", "split", "price", "predicted_price"
    )
    prices = Store(spark, f"{output}/prices").replace(predictions)
    errors = prices.groupBy("split").agg(
        F.count("*").alias("offers"), log_rmse().alias("error")
    )
    _log.info(
        "Price model errors: %s",
        Store(spark, f"{output}/errors").replace(errors).collect(),
    )
    return prices


def offer_price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a price for every valid offer, training on those created before November 2023."""
    tables = read_tables(spark, data_dir, "offers", "vehicle_models")
    return train_and_predict_prices(*tables, output or new_scratch_path(spark))


def _build_pipeline(num_examples: int) -> Pipeline:
    if not num_examples:
        _log.warning(
            "There are no offers to learn from, so every suggested price is 1."
        )
        constant_predictor = SQLTransformer(
            statement="SELECT *, 0D AS prediction FROM __THIS__"
        )
        return Pipeline(stages=[constant_predictor])
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        categoricalCols=list(_CATEGORICAL_FEATURES),
        numFeatures=_NUM_FEATURES,
        outputCol="features",
    )
    regression = LinearRegression(
        regParam=_REGULARIZATION_WEIGHT / num_examples, standardization=False
    )
    return Pipeline(stages=[hasher, regression])
