"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, timestamp_add, trunc

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def to_micros(column: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return expr(f"({column} - {EPOCH}) div interval '0.000001' second")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, expr(EPOCH))


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def round_to_hour(column: str) -> Column:
    """Round a timestamp to the nearest hour, with ties rounding up."""
    return from_micros(floor_to(to_micros(column) + HOUR // 2, HOUR))


def date_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def weather_date() -> Column:
    """Return the observation date, or null if `api_timestamp` is null."""
    return date_of("api_timestamp").alias("weather_date")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_of(column), "month").alias("month_start")
