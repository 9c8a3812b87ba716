"""Marts with one row per city and day, each derived from `totals.day_totals`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from skyledger.observations import CITY_DAY_KEY
from skyledger.operators.totals import mean_of
from skyledger.schemas import METRIC_TYPE

# A day is cloudy above this mean cloud cover, and hot above this mean temperature.
CLOUDY_ABOVE_PCT = 80
HOT_ABOVE_C = 30


def daily_summary(days: DataFrame, *extras: Column | str) -> DataFrame:
    """Return mean temperature, humidity, pressure and wind, min/max temperature, and `extras`."""
    return days.select(
        *CITY_DAY_KEY,
        mean_of("temperature_c").alias("avg_temperature_c"),
        col("temp_min_c_min").cast(METRIC_TYPE).alias("min_temperature_c"),
        col("temp_max_c_max").cast(METRIC_TYPE).alias("max_temperature_c"),
        mean_of("humidity_pct").alias("avg_humidity_pct"),
        mean_of("pressure_hpa").alias("avg_pressure_hpa"),
        mean_of("wind_speed_ms").alias("avg_wind_speed_ms"),
        *extras,
    )


def extreme_days(days: DataFrame) -> DataFrame:
    """Return the daily maximum and minimum temperature reported anywhere in each city."""
    return days.select(
        *CITY_DAY_KEY,
        col("temp_max_c_max").alias("max_temp"),
        col("temp_min_c_min").alias("min_temp"),
    )


def day_types(days: DataFrame) -> DataFrame:
    """Classify days by their rounded means as Cloudy, Rainy, Hot or Normal, in priority order."""
    weather_type = (
        when(mean_of("clouds_pct") > CLOUDY_ABOVE_PCT, "Cloudy")
        .when(mean_of("rain_flag") == 1, "Rainy")
        .when(mean_of("temperature_c") > HOT_ABOVE_C, "Hot")
        .otherwise("Normal")
    )
    return days.select(*CITY_DAY_KEY, weather_type.alias("weather_type"))
