"""Entry points that fit and apply each model using the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import clusters, feels_like, multivariate, next_day, seasons
from skyledger.sources.inputs import raw_observations
from skyledger.sources.scratch import new_folder


def forecast_next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day forecasts of the daily mean temperature for the last four weeks."""
    model_dir = new_folder(spark, "temperature-model")
    return next_day.forecast_temperature(raw_observations(spark, data_dir), model_dir)


def predict_next_day_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day rain probabilities for the last four weeks."""
    return next_day.predict_rain(
        raw_observations(spark, data_dir), new_folder(spark, "rain-model")
    )


def predict_next_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day probabilities of extreme heat or high wind for the last four weeks."""
    return next_day.predict_risk(
        raw_observations(spark, data_dir), new_folder(spark, "risk-model")
    )


def forecast_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next seven daily mean temperatures, with an 80% prediction interval.

    Return one row per city and horizon_days, counted from the city's last day with a temperature.
    lower_c and upper_c are the bounds around predicted_c; day_count is the number of training days.
    """
    return seasons.forecast_next_week(raw_observations(spark, data_dir))


def forecast_week_ahead_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-ahead forecast error per horizon, backtested from thirteen origin dates."""
    return seasons.week_ahead_backtest(raw_observations(spark, data_dir))


def impute_feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict feels-like temperatures where they are missing and on held-out days."""
    model_dir = new_folder(spark, "feels-like-model")
    return feels_like.impute_feels_like(raw_observations(spark, data_dir), model_dir)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four climate types."""
    return clusters.climate_clusters(raw_observations(spark, data_dir))


def seasonal_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's annual temperature curve."""
    return seasons.seasonal_baselines(raw_observations(spark, data_dir))


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose temperature, humidity and wind are jointly anomalous for their city."""
    return multivariate.multivariate_anomalies(raw_observations(spark, data_dir))
