"""Shared helpers for training and saving supervised models and reporting their metrics."""

import logging
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, zeroifnull

from skyledger.sources.files import Folder

log = logging.getLogger(__name__)

RIDGE_PENALTY = 1e-3
IRLS_ITERATIONS = 3


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble a feature vector. Features are assumed centred, so nulls are imputed with 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )


def fit_regression(
    labeled_df: DataFrame, features: Sequence[Column], folder: Folder
) -> Model:
    """Fit a ridge regression on `label`, save it in `folder` and return the reloaded model."""
    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    return _save_and_reload(
        estimator.fit(_build_training_set(labeled_df, features, [-1.0, 1.0])), folder
    )


def fit_robust_regression(
    labeled_df: DataFrame,
    features: Sequence[Column],
    error_scale: float,
    folder: Folder,
) -> Model:
    """Like `fit_regression`, but minimise Cauchy loss by iteratively reweighted least squares.

    Rows with large residuals are downweighted rather than dropped. Initial predictions are 0.
    """
    training_df = _build_training_set(labeled_df, features, [-1.0, 1.0])
    estimator = LinearRegression(
        regParam=RIDGE_PENALTY, solver="normal", weightCol="weight"
    )
    weight = expr(f"1 / (1 + pow((label - prediction) / {error_scale}, 2))").alias(
        "weight"
    )
    predictions_df = training_df.withColumn("prediction", lit(0.0))
    for _ in range(IRLS_ITERATIONS):
        model = estimator.fit(predictions_df.select(*training_df.columns, weight))
        predictions_df = model.transform(training_df)
    return _save_and_reload(model, folder)


def fit_classifier(
    labeled_df: DataFrame, features: Sequence[Column], folder: Folder
) -> Model:
    """Fit a logistic regression on `label`, save it in `folder` and return the reloaded model."""
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    return _save_and_reload(
        estimator.fit(_build_training_set(labeled_df, features, [0.0, 1.0])), folder
    )


def _build_training_set(
    labeled_df: DataFrame, features: Sequence[Column], prior_labels: list[float]
) -> DataFrame:
    # Two synthetic rows with all-zero features and opposite labels act as a weak prior, so
    # training still succeeds when the input is empty or has only one distinct label.
    prior_df = labeled_df.sparkSession.tvf.explode(lit(prior_labels)).select(
        feature_vector([lit(0)] * len(features)), "col"
    )
    training_df = labeled_df.select(
        feature_vector(features).alias("features"), col("label").cast("double")
    )
    return training_df.union(prior_df)


def _save_and_reload(model: Model, folder: Folder) -> Model:
    path = (folder / "model").path
    model.save(path)
    return type(model).load(path)


def report_metrics(folder: Folder, **metrics: float | None) -> None:
    """Log a model's holdout metrics and write them as JSON alongside the model."""
    log.info("held-out quality of %s: %s", folder.path, metrics)
    columns = [lit(value).cast("double").alias(name) for name, value in metrics.items()]
    folder.spark.range(1, numPartitions=1).select(*columns).write.json(
        (folder / "quality").path
    )
