"""Imputation of missing feels-like temperatures by regression on temperature, humidity and wind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, exp, expr, isnull, sqrt, tanh

from skyledger.functions.times import weather_date
from skyledger.functions.weather import is_in_valid_range
from skyledger.models.training import (
    feature_vector,
    fit_robust_regression,
    report_metrics,
)
from skyledger.observations import deduplicate_readings
from skyledger.sources.files import Folder
from skyledger.sources.scratch import checkpoint

# Readings on these days of the month are held out for model evaluation.
HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)
# The wind feature saturates smoothly at this speed, so no single reading can dominate the fit.
WIND_CAP_MS = 100
# A reading with this residual gets half the weight of one with zero residual.
ERROR_SCALE_C = 2


def _build_features() -> list[Column]:
    """Build features from temperature, vapour pressure (Magnus formula) and wind speed."""
    temperature = col("temperature_c").cast("double")
    wind = WIND_CAP_MS * tanh(col("wind_speed_ms") / WIND_CAP_MS)
    saturation_hpa = 6.105 * exp(17.27 * temperature / (237.7 + temperature))
    vapour_hpa = saturation_hpa * col("humidity_pct") / 100
    # Separate terms absorb outlier wind speeds so they do not distort the fit for realistic ones.
    outlier_term = (wind / WIND_CAP_MS) ** 8
    wind_terms = [sqrt(wind), outlier_term]
    return [
        temperature,
        vapour_hpa,
        wind,
        *wind_terms,
        *(temperature * term for term in wind_terms),
    ]


def impute_feels_like(observations: DataFrame, model_dir: Folder) -> DataFrame:
    """Predict the feels-like temperature for readings that lack it and for held-out readings."""
    needs_prediction = isnull("feels_like_c") | dayofmonth(weather_date()).isin(
        *HELD_OUT_DAYS
    )
    valid_readings = checkpoint(
        deduplicate_readings(
            observations,
            "id",
            "temperature_c",
            "feels_like_c",
            "humidity_pct",
            "wind_speed_ms",
        )
        .filter(is_in_valid_range("temperature_c") & is_in_valid_range("humidity_pct"))
        .filter("wind_speed_ms >= 0")
    )
    training = valid_readings.filter(~needs_prediction).withColumn(
        "label", expr("feels_like_c - temperature_c")
    )
    features = _build_features()
    predictions = (
        fit_robust_regression(training, features, ERROR_SCALE_C, model_dir)
        .transform(
            valid_readings.filter(needs_prediction).withColumn(
                "features", feature_vector(features)
            )
        )
        .selectExpr(
            "id",
            "city_name",
            "temperature_c",
            "feels_like_c",
            "temperature_c + prediction as predicted_c",
        )
    )
    metrics = predictions.selectExpr(
        "count(feels_like_c) as rows",
        "avg(abs(predicted_c - feels_like_c)) as mae",
        "avg(double(abs(temperature_c - feels_like_c))) as air_temperature_mae",
    )
    report_metrics(model_dir, **metrics.first().asDict())
    return predictions
