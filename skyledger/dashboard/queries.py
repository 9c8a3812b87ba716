"""Named queries that compute the dashboard datasets from the tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.dashboard import views
from skyledger.dashboard.refresh import refresh_dashboard
from skyledger.marts import queries as marts
from skyledger.marts.current import cities_at_risk
from skyledger.plans.marts import AT_RISK_MART, DAILY_MART, LATEST_MART
from skyledger.sources.inputs import city_geo, raw_observations
from skyledger.sources.warehouse import Warehouse


def latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observations, sorted by city."""
    return views.latest_view(marts.weather_latest_by_city(spark, data_dir))


def daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary mart and return it sorted by date and city."""
    warehouse = Warehouse.scratch(spark, "daily-view")
    daily_mart = warehouse.replace(
        DAILY_MART, marts.weather_daily_summary(spark, data_dir)
    )
    return views.daily_view(daily_mart)


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered options for the city selector."""
    return views.city_list(raw_observations(spark, data_dir))


def _resolve_city(spark: SparkSession, data_dir: str, city: str | None) -> str | None:
    return (
        views.default_city(raw_observations(spark, data_dir)) if city is None else city
    )


def city_kpis(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Return the KPIs for a city, defaulting to the first in the city list."""
    latest = marts.weather_latest_by_city(spark, data_dir)
    return views.city_kpis(latest, _resolve_city(spark, data_dir, city))


def city_daily_series(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return the daily metrics for a city, defaulting to the first in the city list."""
    summary = marts.weather_daily_summary(spark, data_dir)
    return views.city_daily_series(summary, _resolve_city(spark, data_dir, city))


def daily_temp_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily min, average and max temperatures in long format, one row per chart bar."""
    return views.daily_temp_long(marts.weather_daily_summary(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their mean daily temperature and wind speed."""
    return views.city_ranking(marts.weather_daily_summary(spark, data_dir))


def current_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conditions for all cities."""
    return views.current_comparison(marts.weather_latest_by_city(spark, data_dir))


def risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return colour-coded map markers for the cities at risk."""
    return views.risk_map(marts.cities_at_risk(spark, data_dir))
