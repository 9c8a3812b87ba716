"""A small dataset covering the edge cases that the input schemas allow.

All data is synthetic, and the malformed payloads are intentional.
"""

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial
from random import Random

from tests.building import time_at, make_city_geo_row, make_observation, make_response

SKEWED_CITY = "Alda"

# Names that must remain distinct, and two that sort differently in UTF-16 and code point order.
EDGE_CASE_CITY_NAMES = [
    "ALDA",
    "Alda ",
    "Álda",
    "Álda",
    "",
    " ",
    "L'Orn, La",
    "Ａx",
    "\U0001d400x",
]

# Boundary values for every threshold, and the maximum value of the column type.
TEMPERATURES = [None, 35, 35.01, 34.99, 30, 60, 60.01, -90, -90.01, 0, -0.01, 301.15]
WIND_SPEEDS = [None, 12, 11.99, 0, -1, 0.01, 99999999.99]
CONDITIONS = [
    None,
    "Rain",
    "RAIN",
    "Rain ",
    "Rainband",
    "drizzle",
    "Thunderstorm",
    "Clear",
    "",
]

RESPONSE_BODIES = [
    None,
    "",
    "null",
    "42",
    '"text"',
    "{}",
    "<html>Busy</html>",
    '[{"name": "Alda"}]',
    '{"name": "Alda", "main": {"temp": 1',
    '{"name": "Alda"} and more',
    '{"name": "Alda"}{"name": "Bree"}',
    '{"name": "Alda"},{"name": "Bree"}',
    '{"name": "Alda"}]',
    '{"name": "Alda",}',
    "{'name': 'Alda'}",
    '{"name": "Alda", "main": {"temp": NaN}}',
    '{"name": null, "dt": "soon"}',
    '{"Name": "Alda"}',
    '{"name": ""}',
    ' \n{ "name" :\t"\\u00c1lda \\"12\\": x\\\\" , "weather" : [ ] }\r\n',
    '{"name": "Alda", "main": null, "sys": {}, "weather": [{"main": null}, {"main": "Rain"}]}',
    '{"name": "Alda", "main": {"temp": "12"}}',
    '{"name": "Alda", "main": {"temp": true}}',
    '{"name": "Alda", "main": {"temp": [1]}}',
    '{"name": "Alda", "main": {"temp": 1.005, "temp_min": -1.005, "temp_max": 2.5e1}}',
    '{"name": "Alda", "main": {"temp": 99999999.994}}',
    '{"name": "Alda", "main": {"temp": 99999999.996}}',
    '{"name": "Alda", "main": {"pressure": 2147483647, "humidity": 50.0}}',
    '{"name": "Alda", "main": {"pressure": 2147483648}}',
    '{"name": "Alda", "clouds": {"all": 12.5}}',
    '{"name": "Alda", "dt": -1, "sys": {"sunrise": 0, "sunset": 1711852200, "country": "XA"}}',
    '{"name": "Alda", "dt": 1e30}',
    '{"name": "Bree", "id": 7.5, "coord": {"lat": 1000, "lon": -179.99995}, "visibility": "far"}',
    '{"name": "Bree", "timezone": -3600, "rain": {"1h": 0.255}, "wind": {"deg": 360, "gust": 1}}',
    '{"name": "Bree", "a": [[1, "x", null], [{"b.c": false, "": {"k-1": [{}]}}], []], "A": 1}',
]


def _generate_city_geo_rows(random: Random) -> list[dict]:
    def generate_cluster(
        name: str, count: int, lat: float, lon: float, spread: float
    ) -> Iterator[dict]:
        for n in range(count):
            city_lat, city_lon = (
                centre + random.uniform(-spread, spread) for centre in (lat, lon)
            )
            yield make_city_geo_row(
                f"{name} {n}", city_lat, (city_lon + 180) % 360 - 180
            )

    polar_latitudes = (90, 90, 89.9, 89.8, 89.55)
    return [
        make_city_geo_row("alda", 40, 0),
        make_city_geo_row("álda", 40, 0.2),
        make_city_geo_row("", 40, -0.2),
        make_city_geo_row("never observed", 40.1, 0),
        make_city_geo_row("alone", -33, 77),
        *generate_cluster("twin", 8, 40.2, 0.1, 0),
        *generate_cluster("crowd", 40, 40.26, 0.05, 0.02),
        *generate_cluster("plain", 14, 40.2, 0, 0.7),
        *generate_cluster("dateline", 7, -16, 180, 0.2),
        *(make_city_geo_row(f"chain {n}", 10 + 0.25 * n, 20) for n in range(9)),
        *(
            make_city_geo_row(f"pole {n}", lat, 90 * n - 180)
            for n, lat in enumerate(polar_latitudes)
        ),
    ]


def _generate_measurements(random: Random) -> dict:
    def sample_value(edge_cases: list, default: float) -> float | None:
        return random.choice(edge_cases) if random.random() < 0.15 else default

    return {
        "temperature_c": sample_value(TEMPERATURES, random.gauss(31, 5)),
        "feels_like_c": sample_value([None], random.gauss(31, 5)),
        "temp_min_c": sample_value(TEMPERATURES, random.gauss(25, 4)),
        "temp_max_c": sample_value([None], round(random.gauss(33, 3))),
        "pressure_hpa": sample_value(
            [None, 0, 849, 850, 1100, 1101], random.randint(1005, 1017)
        ),
        "humidity_pct": sample_value([None, -1, 0, 100, 101], random.randint(20, 90)),
        "wind_speed_ms": sample_value(WIND_SPEEDS, random.uniform(0, 14)),
        "clouds_pct": sample_value([None, -1, 80, 101], random.randint(50, 100)),
        "weather_main": random.choice(CONDITIONS),
        "weather_description": random.choice(
            [None, "", "cielo raso ", "línea\npartida"]
        ),
        "country_code": random.choice([None, "XA", "XA", "XB"]),
    }


def _generate_observation(
    random: Random, city: str, taken: datetime | None, **columns
) -> dict:
    delay = random.choice(
        [0, 60, 60, 60.000001, 600, -5, 86400, 86401, 3 * 86400, 9 * 86400]
    )
    ingested_at = min(
        (taken or time_at(random.randrange(40))) + timedelta(seconds=delay),
        time_at(40, 5),
    )
    day_start = taken and taken.replace(hour=0, minute=0, second=0, microsecond=0)
    defaults = {
        **_generate_measurements(random),
        "ingestion_timestamp": (
            time_at(40, 6) if random.random() < 0.03 else ingested_at
        ),
        "sunrise_ts": day_start
        and random.choice([None, *5 * [day_start + timedelta(hours=6)]]),
        "sunset_ts": day_start and day_start + timedelta(hours=18),
        "raw_payload": random.choice(RESPONSE_BODIES),
    }
    return make_observation(city, taken, **{**defaults, **columns})


def _generate_skewed_city_rows(
    random: Random, make_row: Callable[..., dict]
) -> Iterator[dict]:
    """Generate more than a third of all rows for a single city.

    Includes a one-hour burst, a heavily duplicated reading key and null API timestamps.
    """
    yield from (
        make_row(SKEWED_CITY, time_at(hours=random.randrange(1920) / 2))
        for _ in range(700)
    )
    yield from (
        make_row(SKEWED_CITY, time_at(30, 2, random.uniform(0, 3600)))
        for _ in range(150)
    )
    yield from (
        make_row(SKEWED_CITY, time_at(9, 2.5), ingestion_timestamp=time_at(10))
        for _ in range(200)
    )
    yield from (make_row(SKEWED_CITY, None) for _ in range(150))


def _generate_city_week(
    city_key: str, random: Random, make_row: Callable[..., dict]
) -> Iterator[dict]:
    """Generate a week of observations with gaps.

    All "chain" cities exceed the heat threshold on day 32, and only the first reports on day 30.
    """
    in_chain = city_key.startswith("chain")
    for day in range(28, 35):
        has_observation = (
            (city_key == "chain 0" or day != 30) if in_chain else random.random() < 0.75
        )
        if has_observation:
            overrides = {"temperature_c": 36} if in_chain and day == 32 else {}
            yield make_row(
                city_key.title(),
                time_at(day, random.choice([11.5, 12, 12, 12.5])),
                **overrides,
            )


def _generate_edge_case_city_rows(make_row: Callable[..., dict]) -> Iterator[dict]:
    for n in range(45):
        yield make_row(
            "Stuck", time_at(hours=7 * n), temperature_c=None if n == 6 else 20.1
        )
    for n in range(130):
        yield make_row("Wet", time_at(hours=7 * n, seconds=n // 9), weather_main="Rain")
    for n in range(2):
        yield make_row(
            "Blind", time_at(n), temperature_c=None, temp_max_c=None, wind_speed_ms=None
        )
    for n in range(20):
        yield make_row("Old", datetime(1969, 12, 31) + timedelta(hours=2.75 * n))
    for n in range(3):
        yield make_row("Huge", time_at(n), temperature_c=(-1) ** n * 99999999.99)
    # The last two values are exactly two standard deviations from the mean, so are not anomalies.
    for n, temperature in enumerate([0.1] * 7 + [-0.2, 0.4]):
        yield make_row("Tie", time_at(n), temperature_c=temperature)
    for n in range(24):
        yield make_row(
            f"Renamed {n // 2}",
            time_at(n // 2),
            raw_payload=json.dumps({"id": (n + 1) // 2}),
        )
    yield make_row("Undated", None)
    yield make_row("Newcomer", time_at(40), ingestion_timestamp=time_at(40))
    yield make_row("Long", time_at(1), weather_description="niebla " * 6000)


def _generate_raw_observations(random: Random, city_geo_rows: list[dict]) -> list[dict]:
    make_row = partial(_generate_observation, random)
    rows = [
        *_generate_skewed_city_rows(random, make_row),
        *_generate_edge_case_city_rows(make_row),
    ]
    for name in EDGE_CASE_CITY_NAMES:
        row_count = random.choice([1, 2, 45])
        rows += [
            make_row(name, time_at(hours=random.randrange(960)))
            for _ in range(row_count)
        ]
    for row in city_geo_rows[4:]:
        rows += _generate_city_week(row["city_key"], random, make_row)
    ids = random.sample(range(-1000, 10 * len(rows)), len(rows))
    return [{**row, "id": row_id} for row, row_id in zip(rows, ids)]


def _generate_api_responses(random: Random) -> list[dict]:
    cases = [(body, 200) for body in RESPONSE_BODIES]
    cases += [
        ('{"name": "Dorn"}', status) for status in (None, None, 399, 400, 404, 500, 502)
    ]
    rows = [
        make_response(
            n,
            body,
            run_id=random.choice([38, 39, 40, 41, 999]),
            requested_city=random.choice(
                ["Alda", "Cael"] if status == 200 else ["Dorn", "Cael"]
            ),
            fetched_at=time_at(random.choice([30, 31, 41]), 7),
            http_status=status,
        )
        for n, (body, status) in enumerate(cases)
    ]
    return rows + random.sample(rows, 10)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    random = Random(7)
    city_geo_rows = _generate_city_geo_rows(random)
    tracking_periods = [
        ("Alda", None, None),
        ("Alda", None, None),
        ("Dorn", time_at(39).date(), None),
        ("Dorn", None, time_at(40).date()),
        ("Erle", time_at(39).date(), time_at(39).date()),
        ("Fenn", time_at(41).date(), time_at(38).date()),
        ("Gale", time_at(400).date(), None),
    ]
    run_times = [time_at(day, 6) for day in range(42)] + [
        time_at(10),
        time_at(10, 6),
        time_at(10, 18),
        time_at(-400),
        time_at(90),
    ]
    return {
        "raw_observations": _generate_raw_observations(random, city_geo_rows),
        "api_responses": _generate_api_responses(random),
        "city_geo": city_geo_rows,
        "tracked_cities": [
            {
                "requested_city": city,
                "tracked_from": start_date,
                "tracked_until": end_date,
            }
            for city, start_date, end_date in tracking_periods
        ],
        "daily_runs": [
            {"run_id": n, "scheduled_at": time} for n, time in enumerate(run_times)
        ],
    }
