"""Test gap filling and station shift detection on injected outages and shifts."""

import json
from math import sin
from random import Random

import pytest

from skyledger.spatial.gaps import fill_gaps
from skyledger.spatial.shifts import apply_shift_corrections, find_shifts
from tests.building import time_at, make_input_df, make_city_geo_row, make_observation
from tests.comparing import assert_same_rows


def test_gap_fill_propagates_one_city_per_iteration(spark):
    cities = [make_city_geo_row(f"town {n}", 0.25 * n, 0) for n in range(17)]
    observations = [
        make_observation(city["city_key"], time_at(day), 0)
        for city in cities
        for day in (0, 2)
    ]
    observations.append(make_observation("town 0", time_at(1), 12.5))
    filled_df = fill_gaps(
        make_input_df(spark, observations), make_input_df(spark, cities, "city_geo")
    )
    assert_same_rows(
        filled_df, [(f"town {n}", time_at(1).date(), 12.5, n) for n in range(1, 17)]
    )


def test_injected_shifts_are_detected_and_corrected(spark):
    rng = Random(3)
    stations = [make_city_geo_row(f"station {n}", 45 + 0.03 * n, 5) for n in range(9)]

    def get_offset(station: int, day: int) -> float:
        return {0: 4 * (day >= 40) - 7 * (day >= 80), 1: 3 * (day >= 60)}.get(
            station, 0
        )

    def make_payload(station: int, day: int) -> str:
        return json.dumps({"id": 10 * station + (station == 1 and day >= 60)})

    def simulate_temperature(station: int, day: int) -> float:
        return (
            15
            + 8 * sin(day / 9)
            + station
            + get_offset(station, day)
            + rng.gauss(0, 0.4)
        )

    observations_df = make_input_df(
        spark,
        [
            make_observation(
                f"Station {n}",
                time_at(day, hour),
                simulate_temperature(n, day),
                raw_payload=make_payload(n, day),
            )
            for n in range(9)
            for day in range(120)
            for hour in (6, 18)
            if n == 0 or rng.random() < 0.8
        ],
    )
    findings = find_shifts(observations_df, make_input_df(spark, stations, "city_geo"))
    shifts_df = findings.shifts.selectExpr(
        "city_key", "shift_date", "double(shift_c)", "renumbered"
    )
    assert sorted(map(tuple, shifts_df.collect())) == [
        ("station 0", time_at(40).date(), pytest.approx(4, abs=0.3), False),
        ("station 0", time_at(80).date(), pytest.approx(-7, abs=0.3), False),
        ("station 1", time_at(60).date(), pytest.approx(3, abs=0.3), True),
    ]

    observations_df = observations_df.union(
        make_input_df(spark, [make_observation("Unlisted 9", time_at(), 10)])
    )
    corrected_rows = apply_shift_corrections(observations_df, findings).collect()
    assert len(corrected_rows) == observations_df.count()
    for row in corrected_rows:
        station, day = int(row.city_name[-1]), (row.api_timestamp - time_at()).days
        expected = pytest.approx(
            get_offset(station, 119) - get_offset(station, day), abs=0.4
        )
        assert float(row.corrected_c - row.temperature_c) == expected
        assert row.is_checked == (station != 9)


def test_undocumented_shifts_are_detected_despite_autocorrelated_noise(spark):
    rng = Random(21)
    stations = [
        make_city_geo_row(f"s{n}", 45 + rng.random(), 5 + rng.random())
        for n in range(60)
    ]
    injected = {
        f"s{n}": (rng.randint(50, 190), rng.choice([-1, 1]) * rng.uniform(2, 5))
        for n in range(15)
    }
    observations = []
    for key in (station["city_key"] for station in stations):
        (shift_day, shift_c), local_noise = injected.get(key, (0, 0)), 0
        for day in range(240):
            local_noise = 0.7 * local_noise + rng.gauss(0, 0.7)
            regional_temp = 15 + 8 * sin(day / 9)
            observations.append(
                make_observation(
                    key,
                    time_at(day, 12),
                    regional_temp + local_noise + shift_c * (day >= shift_day),
                )
            )

    detected = find_shifts(
        make_input_df(spark, observations), make_input_df(spark, stations, "city_geo")
    ).shifts.collect()
    true_positives = [
        row
        for row in detected
        if row.city_key in injected
        and abs((row.shift_date - time_at(injected[row.city_key][0]).date()).days) <= 7
    ]
    print(
        f"{len(true_positives)} of {len(injected)} found, with {len(detected) - len(true_positives)} others"
    )
    assert len(true_positives) >= 0.8 * len(injected) and len(
        true_positives
    ) >= 0.85 * len(detected)
