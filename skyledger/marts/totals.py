"""Partial aggregates shared by all aggregated marts.

A full build computes them once per city and day, then rolls them up by city. A mart built on its
own computes only the aggregates it uses, since Spark prunes the other columns.
"""

from pyspark.sql import DataFrame

from skyledger.functions.times import weather_date
from skyledger.observations import CITY_KEY
from skyledger.operators.totals import Totals

MART_TOTALS = Totals(
    means=(
        "temperature_c",
        "temp_max_c",
        "humidity_pct",
        "pressure_hpa",
        "wind_speed_ms",
        "clouds_pct",
        "rain_flag",
    ),
    squares=("temperature_c",),
    lows=("temp_min_c",),
    highs=("temp_max_c",),
)


def day_totals(staged: DataFrame) -> DataFrame:
    """Compute totals per city and weather_date. Null timestamps are grouped under a null date."""
    return MART_TOTALS.of(staged, [*CITY_KEY, weather_date()])


def city_totals(staged: DataFrame) -> DataFrame:
    """Compute totals per city."""
    return MART_TOTALS.of(staged, CITY_KEY)


def city_totals_from_days(days: DataFrame) -> DataFrame:
    """Roll up `day_totals` by city, giving the same result as `city_totals`."""
    return MART_TOTALS.merge(days, CITY_KEY)
