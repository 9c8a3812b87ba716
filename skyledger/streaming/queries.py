"""Queries that replay an input table through each streaming job, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.inputs import api_responses, city_geo, raw_observations
from skyledger.sources.scratch import new_folder
from skyledger.streaming import jobs
from skyledger.streaming.replay import replay


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into the raw layer and return the ingestion outcome of each."""
    job = jobs.ingest(new_folder(spark, "ingest"))
    return replay(job, api_responses(spark, data_dir), arrival="fetched_at")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated table at the end of the stream."""
    job = jobs.deduplicate(new_folder(spark, "deduplicate"))
    return replay(job, raw_observations(spark, data_dir))


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary at the end of the stream."""
    job = jobs.daily_summary(new_folder(spark, "summary"))
    return replay(job, raw_observations(spark, data_dir))


def stream_rolling_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final temperature and wind aggregates per city and sliding 24-hour window."""
    job = jobs.rolling_conditions(new_folder(spark, "rolling"))
    return replay(job, raw_observations(spark, data_dir))


def stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rain episodes at the end of the stream."""
    job = jobs.rain_episodes(new_folder(spark, "episodes"))
    return replay(job, raw_observations(spark, data_dir))


def stream_cities_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of cities at risk at the end of the stream."""
    job = jobs.risk_board(new_folder(spark, "board"), city_geo(spark, data_dir))
    return replay(job, raw_observations(spark, data_dir))


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts emitted whenever a city's risk began, changed or ended."""
    return replay(
        jobs.risk_alerts(new_folder(spark, "alerts")), raw_observations(spark, data_dir)
    )


def stream_running_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperatures flagged as anomalies on arrival."""
    job = jobs.running_anomalies(new_folder(spark, "anomalies"))
    return replay(job, raw_observations(spark, data_dir))


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed day with its temperature extremes and count of late rows."""
    return replay(
        jobs.closed_days(new_folder(spark, "days")), raw_observations(spark, data_dir)
    )
