"""Tests against hand-calculated results covering thresholds, ties and nulls. All inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from skyledger.catalogue import get_all_queries
from tests.building import (
    time_at,
    make_city_geo_row,
    make_observation,
    make_response,
    write_tables,
)
from tests.comparing import assert_same_rows

MARCH_START = date(2024, 3, 1)
KM_PER_DEGREE = 111.19492664455873


def day(offset: int) -> date:
    return time_at(offset).date()


def make_hourly_observations(
    city: str, temperatures: list, first_id: int = 0
) -> list[dict]:
    return [
        make_observation(city, time_at(hours=n), t, id=first_id + n)
        for n, t in enumerate(temperatures)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rows, converting decimal results to floats."""

    def run_query(
        name: str, observations=(), columns: str = "*", **tables
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / name, raw_observations=observations, **tables
        )
        rows = (
            get_all_queries()[name](spark, data_dir).select(*columns.split()).collect()
        )
        return [
            tuple(float(v) if isinstance(v, Decimal) else v for v in row)
            for row in rows
        ]

    return run_query


def test_daily_temperature_aggregates_ignore_nulls_and_keep_null_dates(run):
    observations = [
        make_observation("A", time_at(), -1.01, temp_min_c=-3, temp_max_c=2),
        make_observation(
            "A", time_at(1, seconds=-1), -1.02, temp_min_c=None, temp_max_c=4
        ),
        make_observation("A", time_at(1), None),
        make_observation("A", None, 7, temp_min_c=6, temp_max_c=8),
    ]
    expected_extremes = [
        ("A", day(0), 4.0, -3.0),
        ("A", day(1), None, None),
        ("A", None, 8.0, 6.0),
    ]
    assert_same_rows(run("extreme_days", observations), expected_extremes)
    stats_by_date = {
        day(0): (-3.0, -1.02, 4.0),
        day(1): (None, None, None),
        None: (6.0, 7.0, 8.0),
    }
    metrics = ("Minimum", "Average", "Maximum")
    expected = [
        ("A", event_date, *stat)
        for event_date, values in stats_by_date.items()
        for stat in zip(metrics, values)
    ]
    assert_same_rows(run("daily_temp_long", observations), expected)


def test_windiest_cities_ranks_nulls_first_and_breaks_ties_by_name(run):
    wind_speeds = [
        ("b", 2.0),
        ("b", 2.01),
        ("Z", 2.01),
        ("Z", None),
        ("c", None),
        ("d", -3),
        ("d", 9),
    ]
    ranked = run(
        "windiest_cities",
        [
            make_observation(city, None, wind_speed_ms=wind)
            for city, wind in wind_speeds
        ],
    )
    assert_same_rows(
        ranked, [("c", None, 1), ("d", 3.0, 2), ("Z", 2.01, 3), ("b", 2.01, 4)]
    )


def test_hottest_cities_returns_top_ten_per_day(run):
    observations = [
        make_observation(city, time_at(), temp_max_c=20) for city in "kjihgfedcb"
    ]
    observations += [
        make_observation("z", time_at(), temp_max_c=20.01),
        make_observation("a", time_at()),
        make_observation("a", None, temp_max_c=50),
    ]
    ranked = run("hottest_cities_per_day", observations, "rank_no city_name")
    assert_same_rows(ranked, enumerate("zbcdefghij", 1))


def test_monthly_rollup_deduplicates_readings_and_separates_null_country_from_total(
    run,
):
    observations = [
        make_observation("A", time_at(), 99, weather_main="Rain", country_code="XA"),
        make_observation(
            "A", time_at(), 35, weather_main="DRIZZLE", country_code="XA", temp_min_c=30
        ),
        make_observation("B", time_at(30), 35.01, weather_main="Rain ", temp_max_c=40),
        make_observation("B", None, 50),
    ]
    city_rows = [
        ("XA", "A", 1, 0, 1, 35.0, 30.0, None),
        (None, "B", 1, 1, 0, 35.01, None, 40.0),
    ]
    expected = [
        *(("city", MARCH_START, *row) for row in city_rows),
        *(("country", MARCH_START, row[0], None, *row[2:]) for row in city_rows),
        ("all", MARCH_START, None, None, 2, 1, 1, 35.01, 30.0, 40.0),
    ]
    assert_same_rows(run("monthly_climate_rollup", observations), expected)


def test_day_begins_at_sunrise_and_night_at_sunset(run):
    sun_times = {"sunrise_ts": time_at(hours=6), "sunset_ts": time_at(hours=18)}
    observations = [
        make_observation(
            "A", time_at(hours=6, seconds=-1), 10, humidity_pct=100, **sun_times
        ),
        make_observation("A", time_at(hours=6), 24.5, humidity_pct=0, **sun_times),
        make_observation("A", time_at(hours=7), 50, **sun_times),
        make_observation("A", time_at(hours=18), 10.01, humidity_pct=100, **sun_times),
        make_observation(
            "A", time_at(hours=19), 14.5, humidity_pct=3, sunrise_ts=time_at(hours=6)
        ),
    ]
    expected = [
        ("day", 1, 19.0, 19.0),
        ("night", 2, 10.01, 10.01),
        ("unknown", 1, 14.5, 14.5),
    ]
    assert_same_rows(
        run("day_night_comfort", observations),
        [("A", MARCH_START, *row) for row in expected],
    )


def test_current_comparison_takes_all_columns_from_latest_row(run):
    observations = [
        make_observation("A", time_at(9), 1, humidity_pct=50),
        make_observation("A", None, 2),
        make_observation("B", time_at(), 3, id=9, ingestion_timestamp=time_at(1)),
        make_observation(
            "B", time_at(), 4, id=8, ingestion_timestamp=time_at(2), humidity_pct=60
        ),
        make_observation("B", time_at(), 5, id=7, ingestion_timestamp=time_at(2)),
    ]
    current = run(
        "current_comparison", observations, "city_name temperature_c humidity_pct"
    )
    assert_same_rows(current, [("A", 2.0, None), ("B", 4.0, 60.0)])


def test_lag_of_exactly_one_day_is_neither_stale_nor_late(run):
    observations = [
        make_observation("A", time_at(4), ingestion_timestamp=time_at(5)),
        make_observation("A", time_at(0), ingestion_timestamp=time_at(1, seconds=0.5)),
        make_observation("A", time_at(1), ingestion_timestamp=time_at(1, seconds=-2)),
        make_observation("A", time_at(2), ingestion_timestamp=time_at(2, seconds=1)),
        make_observation("B", time_at(4, seconds=-1), ingestion_timestamp=time_at(4)),
        make_observation("B", None, ingestion_timestamp=time_at(0)),
        make_observation("C", None, ingestion_timestamp=time_at(5)),
    ]
    expected = [
        ("A", 4, time_at(5), time_at(4), False, 43200.5, 86400.5, 1),
        ("B", 2, time_at(4), time_at(4, seconds=-1), True, 1.0, 1.0, 0),
        ("C", 1, time_at(5), None, True, None, None, 0),
    ]
    assert_same_rows(run("source_freshness", observations), expected)


def test_run_coverage_reports_tracked_cities_without_status_below_400(run):
    periods = [
        ("first", 0, None),
        ("last", None, 0),
        ("early", 1, None),
        ("gone", None, -1),
    ]
    tracked_cities = [
        {"requested_city": city}
        | {
            key: day(n)
            for key, n in zip(("tracked_from", "tracked_until"), bounds)
            if n is not None
        }
        for city, *bounds in [*periods, ("fine",), ("unasked",), ("unasked",)]
    ]
    api_calls = [
        (1, "first", 400),
        (1, "first", 400),
        (2, "last", 500),
        (3, "last", None),
    ]
    api_calls += [(4, "fine", 399), (5, "fine", 500)]
    missing_cities = run(
        "run_coverage",
        columns="requested_city attempts last_status",
        tracked_cities=tracked_cities,
        api_responses=[
            make_response(n, None, requested_city=c, http_status=s)
            for n, c, s in api_calls
        ],
        daily_runs=[{"run_id": n + 1, "scheduled_at": time_at(n, 7)} for n in range(2)],
    )
    assert_same_rows(
        missing_cities, [("first", 1, 400), ("last", 2, None), ("unasked", 0, None)]
    )


def test_reading_gap_requires_full_calendar_day_without_readings(run):
    timestamps = [
        time_at(0),
        time_at(2, seconds=-1),
        time_at(3),
        time_at(3, 5),
        time_at(7),
        None,
    ]
    expected = [
        ("A", time_at(2, seconds=-1), time_at(3), 1),
        ("A", time_at(3, 5), time_at(7), 3),
    ]
    assert_same_rows(
        run("reading_gaps", [make_observation("A", ts) for ts in timestamps]), expected
    )


def test_duplicate_readings_bias_mean_and_null_counts_as_revision(run):
    readings = [(0, 10), (0, 20), (1, 30), (1, 30), (24, 5), (24, None), (48, 1)]
    expected = [
        ("A", day(0), 4, 2, 1, 22.5, 25.0, -2.5),
        ("A", day(1), 2, 1, 1, 5.0, None, None),
    ]
    observations = [
        make_observation("A", time_at(hours=hour), temp) for hour, temp in readings
    ]
    assert_same_rows(run("repeated_pull_bias", observations), expected)


def test_stuck_sensor_requires_six_equal_readings_and_null_resets_streak(run):
    observations = make_hourly_observations(
        "A", [1] * 5 + [None] + [1] * 5 + [None] * 6 + [2] * 5
    )
    observations += [
        make_observation("A", time_at(), 1, id=90),
        make_observation("A", time_at(90), 2, id=91),
    ]
    assert_same_rows(
        run("stuck_sensor_runs", observations),
        [("A", time_at(hours=17), time_at(90), 6, 2.0)],
    )


def test_geo_lookup_ignores_case_but_not_whitespace_or_accents(run):
    observations = [
        make_observation(name, None)
        for name in ("ÁLDA", "ÁLDA", "álda", "Alda", "álda ")
    ]
    geo_rows = [make_city_geo_row("álda", 1, 2), make_city_geo_row("bree", 3, 4)]
    expected = [
        ("álda", "ÁLDA", 1.0, 2.0, 2, "matched"),
        ("álda", "álda", 1.0, 2.0, 1, "matched"),
        ("alda", "Alda", None, None, 1, "no_coordinates"),
        ("álda ", "álda ", None, None, 1, "no_coordinates"),
        ("bree", None, 3.0, 4.0, 0, "never_observed"),
    ]
    assert_same_rows(
        run("city_geo_coverage", observations, city_geo=geo_rows), expected
    )


def test_invalid_payload_field_does_not_affect_other_fields(run):
    nested_fields = {
        "coord": {"lat": -1.00005, "lon": 1000},
        "wind": {"deg": 1.5, "gust": 2.005},
    }
    payload = json.dumps(
        nested_fields
        | {"id": 7, "rain": {"1h": 3}, "visibility": "9", "timezone": -3600}
    )
    observations = [
        make_observation("A", time_at(), id=0, raw_payload=payload),
        make_observation("A", time_at(), id=1, raw_payload=payload[:-1]),
    ]
    expected = [
        (0, "A", 7, -1.0001, None, None, 2.01, 3.0, None, time_at(0, -1)),
        (1, "A", *[None] * 8),
    ]
    assert_same_rows(run("payload_field_backfill", observations), expected)


def test_trend_uses_seven_calendar_day_window_and_change_requires_previous_day(run):
    observations = [
        make_observation("A", time_at(n), t)
        for n, t in [(0, 99), (0, 10), (1, 13), (5, None), (6, 1), (7, 4)]
    ]
    expected = [
        (0, 10.0, None, 10.0, 1),
        (1, 13.0, 3.0, 11.5, 2),
        (6, 1.0, None, 8.0, 3),
    ]
    expected = [
        ("A", day(n), *metrics) for n, *metrics in [*expected, (7, 4.0, 3.0, 6.0, 3)]
    ]
    assert_same_rows(run("calendar_temperature_trend", observations), expected)


def test_record_highs_ignores_ties_and_reports_first_date_of_previous_record(run):
    observations = [
        make_observation("A", time_at(n), temp_max_c=t)
        for n, t in enumerate([None, 20, 20, 19, 20.01])
    ]
    assert_same_rows(
        run("record_highs", observations), [("A", day(4), 20.01, 20.0, day(1))]
    )


def test_risk_thresholds_are_inclusive_and_stale_rows_do_not_trigger_alerts(run):
    readings = [
        (34.99, 11.99),
        (None, None),
        (None, 12),
        (35, 12),
        (35, None),
        (None, 0),
    ]
    observations = [
        make_observation("A", time_at(n), t, id=n, wind_speed_ms=wind)
        for n, (t, wind) in enumerate(readings)
    ]
    expected_periods = [
        ("A", time_at(0), time_at(2), "Normal", 1, 2),
        ("A", time_at(2), time_at(3), "High wind", 2, 1),
        ("A", time_at(3), time_at(5), "Extreme heat", 3, 2),
        ("A", time_at(5), None, "Normal", 1, 1),
    ]
    assert_same_rows(run("risk_history", observations), expected_periods)

    stale_events = enumerate((time_at(1), time_at(5), None), 10)
    observations += [
        make_observation("A", event_time, 40, id=n, ingestion_timestamp=time_at(9))
        for n, event_time in stale_events
    ]
    expected_alerts = [(2, "Normal", 2), (3, "High wind", 3), (5, "Extreme heat", 1)]
    assert_same_rows(
        run("stream_risk_alerts", observations, "id previous_type risk_level"),
        expected_alerts,
    )


def test_seasonal_anomaly_requires_ten_readings_and_more_than_three_mads(run):
    observations = make_hourly_observations(
        "A", [9, 9, 9, 10, 10, 11, 11, 11, 13, 6.99]
    )
    observations += make_hourly_observations(
        "Few", [0] * 8 + [50, None], 100
    ) + make_hourly_observations("Flat", [5] * 9, 200)
    observations.append(make_observation("Flat", time_at(366), 5.01, id=300))
    anomalies = run("seasonal_anomalies", observations, "id median_c mad_c")
    assert_same_rows(anomalies, [(9, 10.0, 1.0), (300, 5.0, 0.0)])


def test_nearest_cities_returns_top_five_within_100_km_and_breaks_ties_by_name(run):
    geo_rows = [
        make_city_geo_row(key, 0, lon)
        for key, lon in zip("gfedcba", [0, 0, 0.1, -0.1, 0.2, -0.2, 0.2])
    ]
    geo_rows += [
        make_city_geo_row("x", 0, 179.5),
        make_city_geo_row("y", 0, -179.6007),
        make_city_geo_row("z", 0, 178.6006),
    ]
    nearest = [
        row for row in run("nearest_cities", city_geo=geo_rows) if row[0] in "gxz"
    ]
    ranked = [
        ("g", n, *neighbour)
        for n, neighbour in enumerate(zip("fdeab", [0, 0.1, 0.1, 0.2, 0.2]), 1)
    ]
    expected = [
        (*row[:3], row[3] * KM_PER_DEGREE) for row in [*ranked, ("x", 1, "y", 0.8993)]
    ]
    assert_same_rows(nearest, expected)


def test_neighbour_check_flags_deviation_over_eight_degrees_with_three_neighbours_within_50_km(
    run,
):
    geo_rows = [
        make_city_geo_row(key, 0, lon)
        for key, lon in zip("abcde", [0, 0.01, 0.02, 0.4496, -0.4497])
    ]
    hourly_temps = [
        (18.01, 9, 10, 11, 18),
        (18, 9, 10, 11, None),
        (40, 9, 10, None, 10),
    ]
    observations = [
        make_observation(key, time_at(hours=hour - 0.5 * (key == "a")), temp)
        for hour, temps in enumerate(hourly_temps)
        for key, temp in zip("abcde", temps)
    ]
    outliers = run("neighbour_temperature_check", observations, city_geo=geo_rows)
    assert_same_rows(outliers, [("a", time_at(), 18.01, 3, 10.0)])


def test_temperature_grid_weights_latest_temperatures_by_inverse_squared_distance(run):
    observations = [
        make_observation("A", time_at(), 99),
        make_observation("A", time_at(1), 10),
        make_observation("A", time_at(2)),
        make_observation("A", None, 99),
    ]
    geo_rows = [make_city_geo_row("a", 0, 0), make_city_geo_row("b", 0, 0.3)]
    grid = run(
        "temperature_grid",
        [*observations, make_observation("B", time_at(), 20)],
        city_geo=geo_rows,
    )
    equator_points = {lon: (count, temp) for lat, lon, count, temp in grid if lat == 0}
    assert sorted(equator_points) == [n / 10 for n in range(-4, 8)]
    assert equator_points[0.1] == (2, pytest.approx(12))
    assert equator_points[0.0] == (
        2,
        pytest.approx(10 + 10 / (1 + (0.3 * KM_PER_DEGREE) ** 2)),
    )
    assert equator_points[0.5] == (1, pytest.approx(20))


def test_running_anomaly_requires_thirty_prior_values_and_more_than_two_stddevs(run):
    baseline = [9, 11] * 15 + [10]
    observations = make_hourly_observations(
        "On", [*baseline, 12]
    ) + make_hourly_observations("Over", [*baseline, 12.01], 100)
    observations += make_hourly_observations(
        "Early", [5] * 29 + [None, 50], 200
    ) + make_hourly_observations("Due", [5] * 30 + [5.01], 300)
    anomalies = run(
        "stream_running_anomalies",
        observations,
        "id prior_count prior_mean prior_stddev",
    )
    assert_same_rows(anomalies, [(131, 31, 10.0, 1.0), (330, 30, 5.0, 0.0)])


def test_daily_window_closes_after_two_days_and_drops_late_rows(run):
    events = [(1, 10), (2, 20), (1, 11), (3, 30), (1, 99), (0, 99), (2, 21)]
    observations = [
        make_observation(
            "A",
            time_at(event_day),
            temp_max_c=max_temp,
            ingestion_timestamp=time_at(10 + n),
        )
        for n, (event_day, max_temp) in enumerate(events)
    ]
    expected = [("A", day(0), 0, 1, None, None), ("A", day(1), 2, 1, 11.0, None)]
    assert_same_rows(run("stream_closed_days", observations), expected)


def test_merge_actions_reflect_latest_daily_batch(run):
    base = [("A", 1), ("B", 1), ("B", 2), ("C", 1)]
    batch = [("A", 1), ("B", 0), ("D", 1)]
    observations = [
        make_observation(city, time_at(event_day), ingestion_timestamp=ingested_at)
        for rows, ingested_at in ((base, time_at(5, seconds=-1)), (batch, time_at(5)))
        for city, event_day in rows
    ]
    rows_by_action = {"updated": base[:1], "kept": base[1:], "inserted": batch[1:]}
    assert_same_rows(
        run(
            "incremental_observation_merge",
            observations,
            "city_name api_timestamp merge_action",
        ),
        [
            (city, time_at(event_day), action)
            for action, rows in rows_by_action.items()
            for city, event_day in rows
        ],
    )
    assert_same_rows(
        run("incremental_latest_upsert", observations, "city_name merge_action"),
        [("A", "updated"), ("B", "kept"), ("C", "kept"), ("D", "inserted")],
    )


def test_incremental_batch_reports_new_flagged_and_cleared_anomalies(run):
    # A single outlier among n values has a z-score of (n - 1) / sqrt(n), which exceeds 2 for n >= 6.
    observations = make_hourly_observations(
        "A", [0] * 4 + [10]
    ) + make_hourly_observations("B", [0] * 5 + [10], 10)
    observations += [
        make_observation("A", time_at(3), 0, id=20),
        make_observation("B", time_at(3), 1000, id=21),
    ]
    changes = run("incremental_anomaly_changes", observations, "id change_kind")
    assert_same_rows(changes, [(4, "flagged"), (15, "cleared"), (21, "new")])
