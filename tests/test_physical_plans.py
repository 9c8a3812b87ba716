"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from skyledger.dashboard import queries as dashboard
from skyledger.marts import queries as marts
from skyledger.spatial import queries as spatial
from tests.comparing import get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def get_shuffle_partitionings(plan: str) -> list[str]:
    return re.findall(r"Arguments: ((?:\w+artitioning\(|SinglePartition).*)", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            marts.extreme_days,
            {"city_name", "api_timestamp", "temp_min_c", "temp_max_c"},
        ),
        (marts.hottest_cities_per_day, {"city_name", "api_timestamp", "temp_max_c"}),
    ],
)
def test_mart_scan_prunes_unused_columns(spark, small_data, query, columns):
    assert get_scanned_columns(get_physical_plan(query(spark, small_data))) == columns


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (marts.stg_weather, 0),
        (marts.climate_comfort_index, 0),
        (marts.anomaly_detection_temp_cities, 0),
        (marts.weather_daily_summary, 1),
        (marts.weather_latest_by_city, 1),
        (dashboard.daily_temp_long, 1),
    ],
)
def test_plan_avoids_extra_shuffles_payload_scans_and_python_udfs(
    spark, small_data, query, count
):
    plan = get_physical_plan(query(spark, small_data))
    assert len(get_shuffle_partitionings(plan)) == count
    assert "raw_payload" not in get_scanned_columns(plan)
    assert "Python" not in plan


def test_filters_are_pushed_down_to_scan(spark, small_data):
    assert "GreaterThan(temperature_c,35.00)" in get_physical_plan(
        marts.days_extreme_heat(spark, small_data)
    )
    for query in (dashboard.city_kpis, dashboard.city_daily_series):
        assert "EqualTo(city_name,Alda)" in get_physical_plan(
            query(spark, small_data, "Alda")
        )


def test_partial_aggregation_and_group_limit_run_before_shuffle(spark, small_data):
    assert "partial_max_by" in get_physical_plan(
        marts.weather_latest_by_city(spark, small_data)
    )
    assert "10, Partial" in get_physical_plan(
        marts.hottest_cities_per_day(spark, small_data)
    )


def test_sliced_window_rescans_only_hot_keys(spark, awkward_data):
    plan = get_physical_plan(marts.temperature_trend(spark, awkward_data))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    has_city_filter = [
        bool(re.search(r"(In|EqualTo)\(city_name", filters))
        for filters in pushed_filters
    ]
    assert has_city_filter == [False, True]


def test_skewed_window_is_partitioned_by_city_and_slice(spark, awkward_data):
    last_shuffle = get_shuffle_partitionings(
        get_physical_plan(marts.temperature_trend(spark, awkward_data))
    )[-1]
    assert re.match(r"hashpartitioning\(city_name#\d+, _slice#\d+", last_shuffle)


def test_station_levels_are_computed_once_and_not_shuffled_for_each_neighbour(
    spark, small_data
):
    plan = get_physical_plan(spatial.station_shifts(spark, small_data))
    assert "avg(excess" not in plan
    assert not [
        shuffle for shuffle in get_shuffle_partitionings(plan) if "excess" in shuffle
    ]
