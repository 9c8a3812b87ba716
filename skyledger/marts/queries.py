"""Entry points that compute each mart and report directly from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.marts import current, daily, monthly, outliers, rankings, series
from skyledger.marts.staging import stage_observations
from skyledger.marts.totals import city_totals, day_totals
from skyledger.sources.inputs import city_geo, raw_observations


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw observations with the payload dropped and a rain flag added."""
    return stage_observations(raw_observations(spark, data_dir))


def weather_latest_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each city."""
    return current.latest_by_city(stg_weather(spark, data_dir))


def cities_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities currently under extreme heat or high wind, with coordinates and risk level."""
    latest = weather_latest_by_city(spark, data_dir)
    return current.cities_at_risk(latest, city_geo(spark, data_dir))


def anomaly_detection_temp_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations more than two standard deviations from their city's mean temperature."""
    staged = stg_weather(spark, data_dir)
    return outliers.temperature_anomalies(staged, city_totals(staged))


def climate_comfort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comfort index for each observation."""
    return series.comfort(stg_weather(spark, data_dir))


def daily_temperature_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature change between consecutive observations of each city."""
    return series.temperature_variation(
        series.temperature_series(stg_weather(spark, data_dir))
    )


def days_extreme_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations above 35 degrees Celsius."""
    return outliers.extreme_heat(stg_weather(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's rolling mean temperature over a trailing window of seven observations."""
    return series.temperature_trend(
        series.temperature_series(stg_weather(spark, data_dir))
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, humidity, pressure and wind per city and day."""
    return daily.daily_summary(day_totals(stg_weather(spark, data_dir)))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum temperature per city and day."""
    return daily.extreme_days(day_totals(stg_weather(spark, data_dir)))


def weather_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each city's days as cloudy, rainy, hot or normal."""
    return daily.day_types(day_totals(stg_weather(spark, data_dir)))


def ranking_hot_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean maximum temperature."""
    return rankings.hottest_cities(city_totals(stg_weather(spark, data_dir)))


def windiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean wind speed."""
    return rankings.windiest_cities(city_totals(stg_weather(spark, data_dir)))


def hottest_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities for each date."""
    return rankings.hottest_per_day(day_totals(stg_weather(spark, data_dir)))


def monthly_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly climate metrics by city, by country and overall."""
    return monthly.climate_rollup(raw_observations(spark, data_dir))


def day_night_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daytime and night-time comfort index per city and month."""
    return monthly.day_night_comfort(raw_observations(spark, data_dir))
