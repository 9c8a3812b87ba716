"""Tests that incremental tables match a full rebuild despite out-of-order rows and retries."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skyledger.incremental.anomalies import AnomalyMart
from skyledger.incremental.episodes import RainEpisodes
from skyledger.incremental.observations import (
    DeduplicatedObservations,
    LatestObservations,
)
from skyledger.incremental.summaries import DailySummary, RollingConditions
from skyledger.incremental.trend import TemperatureSeries
from skyledger.marts import sql as marts_sql
from skyledger.sources.inputs import raw_observations
from skyledger.streaming import sql as streaming_sql
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import assert_matches_sql, assert_same_rows, collect_by_key

NUM_BATCHES = 3


@pytest.fixture
def shuffled(spark, awkward_data):
    """Return the edge-case observations, each assigned to a pseudo-random `batch`."""
    batch_col = pmod(xxhash64("id"), lit(NUM_BATCHES))
    return raw_observations(spark, awkward_data).withColumn("batch", batch_col)


@pytest.mark.parametrize(
    ("kind", "extra_columns", "rebuild"),
    [
        (DeduplicatedObservations, ["merge_action"], streaming_sql.STREAM_DEDUPLICATE),
        (LatestObservations, ["merge_action"], marts_sql.WEATHER_LATEST_BY_CITY),
        (DailySummary, ["refreshed"], streaming_sql.STREAM_DAILY_SUMMARY),
        (RollingConditions, [], streaming_sql.STREAM_ROLLING_CONDITIONS),
        (RainEpisodes, [], streaming_sql.STREAM_RAIN_EPISODES),
        (TemperatureSeries, ["temp_change", "refreshed"], marts_sql.TEMPERATURE_TREND),
    ],
    ids=["deduplicated", "latest", "daily", "rolling", "episodes", "series"],
)
def test_out_of_order_rows_match_full_rebuild(
    folder, shuffled, awkward_data, kind, extra_columns, rebuild
):
    for batch_id in (*range(NUM_BATCHES), 0):
        kind(folder).apply(batch_id, shuffled.filter(col("batch") == batch_id))
    assert_matches_sql(kind(folder).read().drop(*extra_columns), rebuild, awkward_data)


def test_stored_anomalies_reflect_updated_statistics(folder, shuffled, awkward_data):
    mart = AnomalyMart(folder)
    batch_col = col("batch")
    for batch_id in (*range(NUM_BATCHES), NUM_BATCHES - 1):
        mart.apply(
            batch_id,
            shuffled.filter(batch_col == batch_id),
            shuffled.filter(batch_col < batch_id),
        )
    rebuild_sql = marts_sql.anomaly_ids("raw_observations")
    assert_matches_sql(mart.read().select("id"), rebuild_sql, awkward_data)


def test_late_row_refreshes_next_six_rows_regardless_of_time_gap(spark, folder):
    table = TemperatureSeries(folder, "day")
    table.apply(
        0,
        make_input_df(
            spark,
            [make_observation("Alda", time_at(40 * n), 7, id=n) for n in range(16)],
        ),
    )
    table.apply(
        1,
        make_input_df(
            spark, [make_observation("Alda", time_at(40 * 7 + 20), 14, id=99)]
        ),
    )
    refreshed = collect_by_key(table.read().filter("refreshed"), "id", "temp_7d_avg")
    assert refreshed == dict.fromkeys([99, *range(8, 14)], 8.0)


@pytest.mark.parametrize(
    ("kind", "rows_written"),
    [
        (DeduplicatedObservations, 1),
        (DailySummary, 1),
        (RollingConditions, 4),
        (RainEpisodes, 1),
        (TemperatureSeries, 7),
    ],
)
def test_late_row_writes_only_affected_rows_without_rewriting_partitions(
    spark, folder, kind, rows_written
):
    def make_rain_observation(city: str, day: int, ingestion_day: int) -> dict:
        return make_observation(
            city,
            time_at(day),
            10,
            weather_main="Rain",
            ingestion_timestamp=time_at(ingestion_day),
        )

    mart = kind(folder)
    mart.apply(
        0,
        make_input_df(
            spark,
            [
                make_rain_observation(city, n, n)
                for city in ("Alda", "Bree")
                for n in range(120)
            ],
        ),
    )
    files = set(Path(folder.path).rglob("month=*/*.parquet"))
    mart.apply(
        1, make_input_df(spark, [make_rain_observation("Alda", 5, ingestion_day=120)])
    )
    assert mart.table.log.read().count() == rows_written
    assert files and files == set(Path(folder.path).rglob("month=*/*.parquet"))


def test_late_rain_observation_merges_two_episodes(spark, folder):
    def make_rain_df(*hours):
        return make_input_df(
            spark,
            [
                make_observation("Alda", time_at(hours=hour), weather_main="Rain")
                for hour in hours
            ],
        )

    table = RainEpisodes(folder)
    table.apply(0, make_rain_df(20, 34))
    assert table.read().count() == 2
    table.apply(1, make_rain_df(27))
    assert_same_rows(
        table.read(), [("Alda", time_at(hours=20), time_at(hours=34), 3, None, False)]
    )
