"""Tests for sort order, rounding and missing-data handling in the dashboard datasets."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from skyledger.dashboard import queries, views
from skyledger.dashboard.refresh import refresh_dashboard
from skyledger.marts import queries as marts
from skyledger.marts.daily import daily_summary
from skyledger.marts.staging import stage_observations
from skyledger.marts.totals import day_totals
from skyledger.plans.marts import AT_RISK_MART, DAILY_MART, LATEST_MART
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import assert_same_rows


def test_views_are_sorted_in_code_point_order(spark, awkward_data):
    cities = [
        row.city_name for row in queries.latest_view(spark, awkward_data).collect()
    ]
    assert cities == sorted(cities)
    rows = queries.daily_view(spark, awkward_data).collect()
    sort_keys = [(row.weather_date or date.max, row.city_name) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_city_filter_matches_exact_name(spark, awkward_data):
    assert queries.city_kpis(spark, awkward_data, "L'Orn, La").count() == 1
    assert queries.city_kpis(spark, awkward_data, "l'orn, la").count() == 0
    assert queries.city_daily_series(spark, awkward_data, "Tie").count() == 9


def test_ranking_weights_days_equally_and_rounds_half_to_even(spark):
    rows = [
        *(make_observation("Alda", time_at(0, n), 1.02) for n in range(9)),
        make_observation("Alda", time_at(1), 1.03),
    ]
    summary = daily_summary(
        day_totals(
            stage_observations(
                make_input_df(
                    spark, [*rows, make_observation("A blind one", time_at())]
                )
            )
        )
    )
    assert_same_rows(
        views.city_ranking(summary).select(
            "city_name", "avg_temperature_c", "temperature_rank"
        ),
        [("Alda", Decimal("1.02"), 1), ("A blind one", None, 2)],
    )


@pytest.mark.parametrize("metric", views.RANKED_METRICS)
def test_ranking_is_sorted_by_selected_metric(spark, awkward_data, metric):
    ranking = views.city_ranking(
        marts.weather_daily_summary(spark, awkward_data), metric
    )
    ranks = [row[f"{metric}_rank"] for row in ranking.collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_marker_with_null_risk_level_defaults_to_lowest(spark, awkward_data):
    at_risk = marts.cities_at_risk(spark, awkward_data).withColumn(
        "risk_level", lit(None)
    )
    markers = (
        views.risk_map(at_risk).select("risk_level", *views.MARKER_FIELDS).distinct()
    )
    assert_same_rows(markers, [(1, 100, 180, 200, 20000)])


def test_refresh_writes_nothing_when_daily_mart_is_missing(
    spark, warehouse, awkward_data, caplog
):
    warehouse.replace(LATEST_MART, marts.weather_latest_by_city(spark, awkward_data))
    assert refresh_dashboard(warehouse).isEmpty()
    assert DAILY_MART in caplog.text
    assert not warehouse.folder("dashboard").names()


def test_refresh_clears_risk_map_when_no_city_is_at_risk(
    spark, warehouse, awkward_data
):
    at_risk = marts.cities_at_risk(spark, awkward_data)
    warehouse.replace("dashboard.risk_map", views.risk_map(at_risk))
    warehouse.replace(AT_RISK_MART, at_risk.limit(0))
    warehouse.replace(LATEST_MART, marts.weather_latest_by_city(spark, awkward_data))
    warehouse.replace(DAILY_MART, marts.weather_daily_summary(spark, awkward_data))
    assert {row.on_map for row in refresh_dashboard(warehouse).collect()} == {False}
    assert warehouse.read("dashboard.risk_map").isEmpty()
