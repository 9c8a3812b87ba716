"""Marts for extreme and anomalous observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from skyledger.functions.moments import Moments
from skyledger.functions.weather import is_extreme_heat
from skyledger.observations import CITY_KEY
from skyledger.operators.lookups import join_lookup
from skyledger.operators.totals import mean_of

ANOMALY_SIGMAS = 2


def extreme_heat(staged: DataFrame) -> DataFrame:
    """Return observations above the extreme heat threshold."""
    return staged.filter(is_extreme_heat())


def normal_temperature_range() -> Column:
    """Return `low` and `high` from city totals: the mean (2 decimals) +/- 2 standard deviations."""
    moments = Moments.named("temperature_c")
    low, high = moments.usual_range(ANOMALY_SIGMAS, centre=mean_of("temperature_c"))
    return struct(low.alias("low"), high.alias("high"))


def is_outside_range(range_column: str) -> Column:
    """Return whether the temperature is outside a `normal_temperature_range`; never null."""
    return expr(
        f"(temperature_c between {range_column}.low and {range_column}.high) is false"
    )


def temperature_anomalies(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """Return observations more than two standard deviations from their city's mean temperature."""
    ranges = cities.select(*CITY_KEY, normal_temperature_range().alias("usual"))
    with_ranges = join_lookup(staged, ranges, CITY_KEY, split_by=["id"])
    return with_ranges.filter(is_outside_range("usual")).select(*staged.columns)
