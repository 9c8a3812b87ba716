"""Meteorological rules for rain, extreme heat, high wind and valid measurement ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Lowercase weather_main values that indicate rain.
RAIN_CONDITIONS = ("rain", "drizzle", "thunderstorm")
RAIN_FLAG_SQL = f"if(lower(weather_main) in {RAIN_CONDITIONS}, 1, 0)"

# Extreme heat and high wind thresholds, and the level of each risk type.
EXTREME_HEAT_C = 35
HIGH_WIND_MS = 12
NORMAL = "Normal"
HIGH_WIND = "High wind"
EXTREME_HEAT = "Extreme heat"
RISK_LEVELS = {NORMAL: 1, HIGH_WIND: 2, EXTREME_HEAT: 3}

# Inclusive bounds on the values a working sensor can report.
VALID_RANGES = {
    "temperature_c": (-90, 60),
    "humidity_pct": (0, 100),
    "clouds_pct": (0, 100),
    "pressure_hpa": (850, 1100),
}


def rain_flag() -> Column:
    """Return 1 for a rainy observation and 0 otherwise, including when the condition is null."""
    return expr(RAIN_FLAG_SQL)


def is_extreme_heat() -> Column:
    """Check whether the temperature is strictly above the heat threshold.

    Risk classification, in contrast, treats the threshold as inclusive.
    """
    return col("temperature_c") > EXTREME_HEAT_C


def is_high_wind(column: str = "wind_speed_ms") -> Column:
    """Check whether the wind speed is at or above the threshold; false if the speed is null."""
    return coalesce(col(column) >= HIGH_WIND_MS, lit(False))


def _map_risk(value_by_risk: dict) -> Column:
    heat_case = when(
        col("temperature_c") >= EXTREME_HEAT_C, value_by_risk[EXTREME_HEAT]
    )
    return heat_case.when(is_high_wind(), value_by_risk[HIGH_WIND]).otherwise(
        value_by_risk[NORMAL]
    )


def risk_type() -> Column:
    """Return an observation's risk type. Heat takes precedence over wind."""
    return _map_risk({risk: risk for risk in RISK_LEVELS}).alias("risk_type")


def risk_level() -> Column:
    """Return an observation's risk level, from 1 (no risk) to 3."""
    return _map_risk(RISK_LEVELS).alias("risk_level")


def is_at_risk() -> Column:
    """Check whether an observation shows extreme heat or high wind; never null."""
    return risk_level() > RISK_LEVELS[NORMAL]


def comfort_index() -> Column:
    """Compute Thom's discomfort index in exact decimal arithmetic, rounded to two places."""
    return expr(
        "cast(temperature_c - (0.55 - 0.0055 * humidity_pct) * (temperature_c - 14.5)"
        " as decimal(18,2))"
    )


def is_in_valid_range(column: str) -> Column:
    """Check whether a measure is within its valid range; null if the measure is null."""
    return col(column).between(*VALID_RANGES[column])


def null_if_out_of_range(column: str) -> Column:
    """Replace values outside the measure's valid range with null."""
    return when(is_in_valid_range(column), col(column))
