"""Marts for the current conditions in each city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from skyledger.functions.weather import is_at_risk, risk_level, risk_type
from skyledger.observations import ARRIVAL_ORDER, latest_per_city

LATEST_COLUMNS = (
    "city_name",
    "country_code",
    "api_timestamp",
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
    "weather_main",
    "weather_description",
    "clouds_pct",
)
RISK_EVIDENCE_COLUMNS = (
    "api_timestamp",
    "temperature_c",
    "humidity_pct",
    "wind_speed_ms",
    "weather_main",
    "weather_description",
)


def latest_by_city(staged: DataFrame) -> DataFrame:
    """Return the latest observation for each city. Null timestamps sort as the most recent."""
    return latest_per_city(staged.select(*LATEST_COLUMNS, *ARRIVAL_ORDER)).drop(
        *ARRIVAL_ORDER
    )


def cities_at_risk(latest: DataFrame, city_geo: DataFrame) -> DataFrame:
    """Return cities whose latest observation indicates a risk, with coordinates where available."""
    return (
        latest.filter(is_at_risk())
        .withColumn("city_key", lower("city_name"))
        .join(city_geo.select("city_key", "lat", "lon"), "city_key", "left")
        .select(
            "city_name", "lat", "lon", *RISK_EVIDENCE_COLUMNS, risk_type(), risk_level()
        )
    )
