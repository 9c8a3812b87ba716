"""Named queries that run the climate analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import days, risk, robust, series
from skyledger.sources.inputs import daily_runs, raw_observations
from skyledger.sources.scratch import stored


def calendar_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day temperature change and the 7-day mean, regardless of polling rate."""
    return days.calendar_trend(raw_observations(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days of extreme heat."""
    return days.heat_waves(raw_observations(spark, data_dir))


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city set a new record high."""
    return days.record_highs(raw_observations(spark, data_dir))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures hourly, interpolating gaps of up to six hours."""
    return series.hourly_temperatures(raw_observations(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each city's temperatures with a one-day half-life."""
    return series.smoothed_temperatures(raw_observations(spark, data_dir))


def pressure_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sharp pressure drops and flag whether high wind followed."""
    return series.pressure_drops(raw_observations(spark, data_dir))


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's risk states as validity intervals and return the stored table."""
    return stored(risk.risk_periods(raw_observations(spark, data_dir)), "risk-history")


def risk_as_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities at risk as of each scheduled run."""
    return risk.risk_as_of_runs(
        raw_observations(spark, data_dir), daily_runs(spark, data_dir)
    )


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperatures that are outliers for their city and month of the year."""
    return robust.seasonal_anomalies(raw_observations(spark, data_dir))


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature mean and standard deviation, excluding outliers."""
    return robust.clipped_baseline(raw_observations(spark, data_dir))
