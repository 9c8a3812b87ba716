"""Queries that backfill each incremental table from a data directory, then apply its last day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.incremental.anomalies import AnomalyMart
from skyledger.incremental.job import IncrementalMarts
from skyledger.incremental.observations import (
    DeduplicatedObservations,
    LatestObservations,
)
from skyledger.incremental.summaries import DailySummary
from skyledger.incremental.trend import TemperatureSeries
from skyledger.plans.marts import control_totals
from skyledger.schemas import TIMESTAMP_TYPE
from skyledger.sources.inputs import api_responses, raw_observations
from skyledger.sources.scratch import new_folder
from skyledger.sources.warehouse import Warehouse


def _split_off_last_day(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those ingested before the last ingestion date and those ingested on it."""
    last_date = raw.agg(
        F.max("ingestion_timestamp").cast("date").cast("string")
    ).first()[0]
    is_earlier = col("ingestion_timestamp") < lit(last_date).cast(TIMESTAMP_TYPE)
    return raw.filter(is_earlier), raw.filter(~is_earlier)


def _replay_incremental_load(table, spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the history, the last day and a no-op retry of that day, then read the table."""
    history_df, last_day_df = _split_off_last_day(raw_observations(spark, data_dir))
    for batch_no, batch_df in ((0, history_df), (1, last_day_df), (1, last_day_df)):
        table.apply(batch_no, batch_df)
    return table.read()


def incremental_observation_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings with their merge actions from the last day's batch."""
    table = DeduplicatedObservations(new_folder(spark, "merge"))
    return _replay_incremental_load(table, spark, data_dir)


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary, flagging the rows refreshed by the last day's batch."""
    table = DailySummary(new_folder(spark, "summary"))
    return _replay_incremental_load(table, spark, data_dir).drop("row_count")


def incremental_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per city with its merge action from the last day's batch."""
    return _replay_incremental_load(
        LatestObservations(new_folder(spark, "latest")), spark, data_dir
    )


def incremental_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages and deltas, flagging the rows refreshed by the last day's batch."""
    table = TemperatureSeries(new_folder(spark, "series"))
    return _replay_incremental_load(table, spark, data_dir)


def incremental_anomaly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations the last day's batch adds to or removes from the anomaly mart."""
    history_df, last_day_df = _split_off_last_day(raw_observations(spark, data_dir))
    mart = AnomalyMart(new_folder(spark, "anomalies"))
    mart.apply(0, history_df, earlier_pulls=history_df.limit(0))
    mart.apply(1, last_day_df, earlier_pulls=history_df)
    return mart.changes.read(1)
