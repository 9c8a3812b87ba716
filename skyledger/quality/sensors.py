"""Measurement quality checks: stuck sensors and averages biased by duplicate readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, max_by, struct

from skyledger.functions.means import rounded_mean, rounded_ratio
from skyledger.functions.times import weather_date
from skyledger.observations import (
    ARRIVAL_ORDER,
    CITY_KEY,
    READING_GROUP_KEY,
    filter_dated,
    reading_slices,
    deduplicate_readings,
)
from skyledger.operators.runs import find_runs
from skyledger.schemas import METRIC_TYPE


def find_stuck_runs(raw_df: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least `min_readings` consecutive identical temperatures for each city."""
    readings_df = deduplicate_readings(raw_df, "temperature_c")
    return (
        find_runs(
            readings_df,
            reading_slices(raw_df),
            "api_timestamp",
            "temperature_c",
            min_readings,
        )
        .filter("temperature_c is not null")
        .withColumnRenamed("row_count", "reading_count")
        .select("city_name", "first_at", "last_at", "reading_count", "temperature_c")
    )


def repeated_pull_bias(raw_df: DataFrame) -> DataFrame:
    """Compare raw and deduplicated mean temperatures for each city and day with duplicates."""
    reading_stats_df = (
        filter_dated(raw_df)
        .groupBy(*READING_GROUP_KEY)
        .agg(
            count("*").alias("pulls"),
            count("temperature_c").alias("measured"),
            F.sum("temperature_c").alias("total"),
            (F.min("temperature_c") < F.max("temperature_c")).alias("values_differ"),
            max_by("temperature_c", struct(*ARRIVAL_ORDER)).alias("final"),
        )
    )
    is_revised = expr("values_differ or measured not in (0, pulls)")
    return (
        reading_stats_df.groupBy(*CITY_KEY, weather_date())
        .agg(
            F.sum("pulls").alias("row_count"),
            count("*").alias("reading_count"),
            count_if(is_revised).alias("revised_readings"),
            rounded_ratio(F.sum("total"), F.sum("measured")).alias("raw_avg_c"),
            rounded_mean("final").alias("deduplicated_avg_c"),
        )
        .filter("row_count > reading_count")
        .withColumn(
            "bias_c", expr(f"cast(raw_avg_c - deduplicated_avg_c as {METRIC_TYPE})")
        )
    )
