"""Entry points that run the approximate reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sketches import distinct, percentiles
from skyledger.sources.inputs import raw_observations
from skyledger.sources.scratch import stored


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each city."""
    return percentiles.temperature_percentiles(raw_observations(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and readings per month and overall from stored daily sketches."""
    sketches_df = distinct.daily_sketches(raw_observations(spark, data_dir))
    return distinct.distinct_counts(stored(sketches_df, "distinct-sketches"))


def approx_wind_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly wind speed percentiles per country from stored daily sketches."""
    sketches_df = percentiles.daily_wind_sketches(raw_observations(spark, data_dir))
    return percentiles.monthly_wind_percentiles(stored(sketches_df, "wind-sketches"))
