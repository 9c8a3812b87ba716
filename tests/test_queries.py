"""Test every query on typical, edge-case and empty tables, against reference SQL where available."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from math import isfinite

import pytest

from skyledger.catalogue import get_all_queries
from skyledger.climate import queries as climate
from skyledger.climate import sql as climate_sql
from skyledger.dashboard import queries as dashboard
from skyledger.dashboard import sql as dashboard_sql
from skyledger.incremental import queries as incremental
from skyledger.incremental import sql as incremental_sql
from skyledger.marts import queries as marts
from skyledger.marts import sql as marts_sql
from skyledger.operators.lookups import BROADCAST_BYTES_SETTING
from skyledger.plans import queries as plans
from skyledger.plans import sql as plans_sql
from skyledger.quality import queries as quality
from skyledger.quality import sql as quality_sql
from skyledger.spatial import queries as spatial
from skyledger.spatial import sql as spatial_sql
from skyledger.streaming import queries as streaming
from skyledger.streaming import sql as streaming_sql
from tests.comparing import assert_same_rows, connect_duckdb

REFERENCE_SQL = {
    plans.archive_raw_by_month: plans_sql.ARCHIVE_RAW_BY_MONTH,
    plans.payload_field_backfill: plans_sql.PAYLOAD_FIELD_BACKFILL,
    marts.stg_weather: marts_sql.STG_WEATHER,
    marts.weather_latest_by_city: marts_sql.WEATHER_LATEST_BY_CITY,
    marts.cities_at_risk: marts_sql.CITIES_AT_RISK,
    marts.anomaly_detection_temp_cities: marts_sql.ANOMALY_DETECTION_TEMP_CITIES,
    marts.climate_comfort_index: marts_sql.CLIMATE_COMFORT_INDEX,
    marts.daily_temperature_variation: marts_sql.DAILY_TEMPERATURE_VARIATION,
    marts.days_extreme_heat: marts_sql.DAYS_EXTREME_HEAT,
    marts.temperature_trend: marts_sql.TEMPERATURE_TREND,
    marts.weather_daily_summary: marts_sql.WEATHER_DAILY_SUMMARY,
    marts.extreme_days: marts_sql.EXTREME_DAYS,
    marts.weather_type_day: marts_sql.WEATHER_TYPE_DAY,
    marts.ranking_hot_cities: marts_sql.RANKING_HOT_CITIES,
    marts.windiest_cities: marts_sql.WINDIEST_CITIES,
    marts.hottest_cities_per_day: marts_sql.HOTTEST_CITIES_PER_DAY,
    marts.monthly_climate_rollup: marts_sql.MONTHLY_CLIMATE_ROLLUP,
    marts.day_night_comfort: marts_sql.DAY_NIGHT_COMFORT,
    dashboard.latest_view: dashboard_sql.LATEST_VIEW,
    dashboard.daily_view: dashboard_sql.DAILY_VIEW,
    dashboard.city_list: dashboard_sql.CITY_LIST,
    dashboard.city_kpis: dashboard_sql.CITY_KPIS,
    dashboard.city_daily_series: dashboard_sql.CITY_DAILY_SERIES,
    dashboard.daily_temp_long: dashboard_sql.DAILY_TEMP_LONG,
    dashboard.city_ranking: dashboard_sql.CITY_RANKING,
    dashboard.current_comparison: dashboard_sql.CURRENT_COMPARISON,
    dashboard.risk_map: dashboard_sql.RISK_MAP,
    incremental.incremental_observation_merge: incremental_sql.INCREMENTAL_OBSERVATION_MERGE,
    incremental.incremental_daily_summary: incremental_sql.INCREMENTAL_DAILY_SUMMARY,
    incremental.incremental_latest_upsert: incremental_sql.INCREMENTAL_LATEST_UPSERT,
    incremental.incremental_temperature_trend: incremental_sql.INCREMENTAL_TEMPERATURE_TREND,
    incremental.incremental_anomaly_changes: incremental_sql.INCREMENTAL_ANOMALY_CHANGES,
    quality.data_quality_checks: quality_sql.DATA_QUALITY_CHECKS,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.run_coverage: quality_sql.RUN_COVERAGE,
    quality.reading_gaps: quality_sql.READING_GAPS,
    quality.payload_audit: quality_sql.PAYLOAD_AUDIT,
    quality.payload_schema_drift: quality_sql.PAYLOAD_SCHEMA_DRIFT,
    quality.repeated_pull_bias: quality_sql.REPEATED_PULL_BIAS,
    quality.stuck_sensor_runs: quality_sql.STUCK_SENSOR_RUNS,
    quality.city_geo_coverage: quality_sql.CITY_GEO_COVERAGE,
    quality.city_name_variants: quality_sql.CITY_NAME_VARIANTS,
    quality.city_identity_groups: quality_sql.CITY_IDENTITY_GROUPS,
    quality.repair_observations: quality_sql.REPAIR_OBSERVATIONS,
    quality.city_geo_backfill: quality_sql.CITY_GEO_BACKFILL,
    climate.calendar_temperature_trend: climate_sql.CALENDAR_TEMPERATURE_TREND,
    climate.heat_waves: climate_sql.HEAT_WAVES,
    climate.record_highs: climate_sql.RECORD_HIGHS,
    climate.hourly_resample: climate_sql.HOURLY_RESAMPLE,
    climate.smoothed_temperature: climate_sql.SMOOTHED_TEMPERATURE,
    climate.pressure_drops: climate_sql.PRESSURE_DROPS,
    climate.risk_history: climate_sql.RISK_HISTORY,
    climate.risk_as_of_runs: climate_sql.RISK_AS_OF_RUNS,
    climate.seasonal_anomalies: climate_sql.SEASONAL_ANOMALIES,
    climate.clipped_temperature_baseline: climate_sql.CLIPPED_TEMPERATURE_BASELINE,
    spatial.nearest_cities: spatial_sql.NEAREST_CITIES,
    spatial.neighbour_temperature_check: spatial_sql.NEIGHBOUR_TEMPERATURE_CHECK,
    spatial.temperature_grid: spatial_sql.TEMPERATURE_GRID,
    spatial.neighbour_gap_fill: spatial_sql.NEIGHBOUR_GAP_FILL,
    streaming.stream_ingest_responses: streaming_sql.STREAM_INGEST_RESPONSES,
    streaming.stream_deduplicate: streaming_sql.STREAM_DEDUPLICATE,
    streaming.stream_daily_summary: streaming_sql.STREAM_DAILY_SUMMARY,
    streaming.stream_rolling_conditions: streaming_sql.STREAM_ROLLING_CONDITIONS,
    streaming.stream_rain_episodes: streaming_sql.STREAM_RAIN_EPISODES,
    streaming.stream_cities_at_risk: streaming_sql.STREAM_CITIES_AT_RISK,
    streaming.stream_risk_alerts: streaming_sql.STREAM_RISK_ALERTS,
    streaming.stream_running_anomalies: streaming_sql.STREAM_RUNNING_ANOMALIES,
    streaming.stream_closed_days: streaming_sql.STREAM_CLOSED_DAYS,
}
QUERIES_WITHOUT_SQL = [
    query for query in get_all_queries().values() if query not in REFERENCE_SQL
]


@pytest.fixture(scope="module")
def results(request, spark, small_data, awkward_data, empty_data):
    """Yield futures holding the columns and rows of every selected test's query.

    Query planning dominates the runtime on small inputs, so each package runs in its own thread.
    The edge-case tables use a session with broadcast joins disabled to simulate large lookups.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set(BROADCAST_BYTES_SETTING, "0")
    inputs = {
        "small_data": (spark, small_data),
        "awkward_data": (no_broadcast_session, awkward_data),
        "empty_data": (spark, empty_data),
    }

    def run_query(query, tables):
        result_df = query(*inputs[tables])
        return result_df.columns, result_df.collect()

    thread_pools = defaultdict(lambda: ThreadPoolExecutor(1))
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            query, tables = (
                test.callspec.params["query"],
                test.callspec.params["tables"],
            )
            futures[query, tables] = thread_pools[query.__module__].submit(
                run_query, query, tables
            )
    yield futures
    for pool in thread_pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(request, results, query, tables):
    columns, rows = results[query, tables].result()
    with connect_duckdb(request.getfixturevalue(tables)) as connection:
        expected = connection.sql(REFERENCE_SQL[query])
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
    assert rows or tables == "empty_data"


@pytest.mark.parametrize("tables", ["awkward_data", "empty_data"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_estimates_are_finite_and_empty_input_returns_no_rows(results, query, tables):
    _, rows = results[query, tables].result()
    assert all(
        isfinite(value) for row in rows for value in row if isinstance(value, float)
    )
    assert not rows or tables != "empty_data"
