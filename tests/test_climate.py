"""Boundary tests for per-city climate rules, with expectations computed by hand or iteratively."""

from datetime import timedelta
from random import Random
from statistics import stdev

from skyledger.climate import days, risk, robust, series
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import assert_same_rows, collect_by_key


def test_missing_or_revised_day_ends_heat_wave(spark):
    hot_days = [
        make_observation("Alda", time_at(day), 40 if day in (1, 2) else 36)
        for day in (0, 1, 2, 4, 5, 6)
    ]
    revised = make_observation("Alda", time_at(6), 35)
    waves = days.heat_waves(make_input_df(spark, [*hot_days, revised]))
    assert [tuple(wave) for wave in waves.collect()] == [
        ("Alda", time_at(0).date(), time_at(2).date(), 3, 40, time_at(1))
    ]


def test_hourly_temperatures_interpolate_gaps_up_to_six_hours(spark):
    readings = [
        (time_at(hours=0.5), 0),
        (time_at(hours=6.5), 12),
        (time_at(hours=13), 5),
    ]
    hourly_df = series.hourly_temperatures(
        make_input_df(spark, (make_observation("Alda", *r) for r in readings))
    )
    interpolated = [
        ("Alda", time_at(hours=hour), 2.0 * hour - 1, True) for hour in range(1, 7)
    ]
    assert_same_rows(
        hourly_df, [*interpolated, ("Alda", time_at(hours=13), 5.0, False)]
    )


def test_exponential_smoothing_matches_recurrence_across_bursts_and_long_gaps(spark):
    random = Random(5)
    observed_at = time_at()
    smoothed = None
    observations, expected = [], []
    for n in range(600):
        gap = timedelta(
            days=700 if n % 250 == 249 else random.choice([0.0001, 0.01, 0.5])
        )
        observed_at = observed_at + gap
        temperature = random.randrange(-20, 40)
        weight = 0.5 ** (gap / timedelta(days=1))
        smoothed = (
            weight * smoothed + (1 - weight) * temperature
            if observations
            else float(temperature)
        )
        observations.append(make_observation("Alda", observed_at, temperature))
        expected.append((observed_at, smoothed))
    result = series.smoothed_temperatures(make_input_df(spark, observations))
    assert_same_rows(result.select("api_timestamp", "smoothed_c"), expected)


def test_pressure_drop_windows_include_outer_bounds(spark):
    observations = [
        make_observation("Alda", time_at(0, 3, -1), pressure_hpa=1030),
        make_observation("Alda", time_at(0, 3), pressure_hpa=1021),
        make_observation("Alda", time_at(1, 3), pressure_hpa=1011, wind_speed_ms=30),
        make_observation("Alda", time_at(2, 3), pressure_hpa=0, wind_speed_ms=12),
        make_observation("Alda", time_at(2, 3, 1), wind_speed_ms=20),
    ]
    drops = series.pressure_drops(make_input_df(spark, observations)).collect()
    assert list(map(tuple, drops)) == [("Alda", time_at(1, 3), 1011, 10, 12, True)]


def test_outlier_clipping_iterates_until_convergence(spark):
    inliers = [19, 21] * 20
    observations = [
        make_observation("Alda", time_at(n), temperature)
        for n, temperature in enumerate([*inliers, 30, 300])
    ]
    baseline = robust.clipped_baseline(
        make_input_df(spark, [*observations, make_observation("Bree", time_at(), 5)])
    )
    assert_same_rows(
        baseline,
        [("Alda", 40, 2, 2, 20.0, stdev(inliers)), ("Bree", 1, 0, 0, 5.0, None)],
    )


def test_as_of_risk_uses_only_rows_ingested_before_each_run(spark):
    observations = [
        make_observation("Alda", time_at(0), 40, ingestion_timestamp=time_at(1, 6)),
        make_observation("Alda", time_at(-5), 10, ingestion_timestamp=time_at(3)),
        make_observation("Alda", time_at(1), 10, ingestion_timestamp=time_at(4)),
    ]
    schedule = [{"run_id": day, "scheduled_at": time_at(day, 6)} for day in range(6)]
    result = risk.risk_as_of_runs(
        make_input_df(spark, observations), make_input_df(spark, schedule, "daily_runs")
    )
    assert collect_by_key(result, "run_id", "risk_level") == {2: 3, 3: 3}
