"""Boundary tests for the marts' business rules, with expected results computed by hand."""

from decimal import Decimal

from pyspark.sql.functions import lit

from skyledger.functions.means import rounded_ratio
from skyledger.marts import current, daily, outliers, rankings, series
from skyledger.marts.staging import stage_observations
from skyledger.marts.totals import city_totals, city_totals_from_days, day_totals
from skyledger.sources.cities import spanish_cities
from skyledger.sources.inputs import raw_observations
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import assert_same_rows, collect_by_key, collect_sorted


def make_staged_df(spark, *rows):
    return stage_observations(make_input_df(spark, rows))


def test_rain_flag_uses_case_insensitive_exact_match(spark):
    expected_flags = {
        "Rain": 1,
        "DRIZZLE": 1,
        "thunderstorm": 1,
        "Rain ": 0,
        "Rainband": 0,
        None: 0,
    }
    rows = [
        make_observation("Alda", time_at(), weather_main=condition)
        for condition in expected_flags
    ]
    null_city_row = make_observation(None, time_at(), weather_main="Snow")
    assert (
        collect_by_key(
            make_staged_df(spark, *rows, null_city_row), "weather_main", "rain_flag"
        )
        == expected_flags
    )


def test_null_timestamp_ranks_latest_and_ties_break_by_ingestion_order(spark):
    staged_df = make_staged_df(
        spark,
        make_observation("Alda", None, 1),
        make_observation("Alda", time_at(9), 2),
        make_observation("Bree", time_at(1), 3, ingestion_timestamp=time_at(3)),
        make_observation("Bree", time_at(1), 4, ingestion_timestamp=time_at(2)),
        make_observation("Cael", time_at(1), 5),
        make_observation("Cael", time_at(1), None),
    )
    latest = collect_by_key(
        current.latest_by_city(staged_df), "city_name", "temperature_c"
    )
    assert latest == {"Alda": 1, "Bree": 3, "Cael": None}


def test_risk_thresholds_are_inclusive_and_heat_takes_precedence_over_wind(spark):
    latest = make_staged_df(
        spark,
        make_observation("MÁLAGA", time_at(), 35, wind_speed_ms=20),
        make_observation("Málaga", time_at(), 34.99, wind_speed_ms=12),
        make_observation("Seville", time_at(), None, wind_speed_ms=12),
        make_observation("Vigo", time_at(), 34.99, wind_speed_ms=11.99),
    )
    at_risk = current.cities_at_risk(latest, spanish_cities(spark))
    assert_same_rows(
        at_risk.select("city_name", "lat", "risk_type", "risk_level"),
        [
            ("MÁLAGA", Decimal("36.7213"), "Extreme heat", 3),
            ("Málaga", Decimal("36.7213"), "High wind", 2),
            ("Seville", None, "High wind", 2),
        ],
    )


def test_extreme_heat_threshold_is_exclusive(spark):
    staged_df = make_staged_df(
        spark,
        *(
            make_observation("Alda", time_at(), temperature)
            for temperature in (35, 35.01, None)
        ),
    )
    assert collect_sorted(outliers.extreme_heat(staged_df), "id", "temperature_c") == [
        Decimal("35.01")
    ]


def test_anomalies_strictly_exceed_two_standard_deviations(spark):
    temperatures = {
        "On": [0.1] * 7 + [-0.2, 0.4],
        "Beyond": [0] * 8 + [-3, 3],
        "Single": [99],
    }
    staged_df = make_staged_df(
        spark,
        *(
            make_observation(city, time_at(), t)
            for city, values in temperatures.items()
            for t in values
        ),
    )
    anomalies = outliers.temperature_anomalies(staged_df, city_totals(staged_df))
    assert collect_sorted(anomalies, "id", "temperature_c") == [-3, 3]


def test_series_uses_row_window_preserves_nulls_and_sorts_null_timestamps_last(spark):
    null_timestamp_row = make_observation("Alda", None, 100, id=99)
    temperatures = [None, 2, 4, None, 6, 8, 10, 12]
    rows = [
        make_observation("Alda", time_at(30 * n), temperature, id=n)
        for n, temperature in enumerate(temperatures)
    ]
    result = series.temperature_series(make_staged_df(spark, null_timestamp_row, *rows))
    assert collect_sorted(result, "id", "temp_change") == [
        None,
        None,
        2,
        None,
        None,
        2,
        2,
        2,
        88,
    ]
    assert_same_rows(
        result.select("id", "temp_7d_avg"),
        [*enumerate([None, 2.0, 3.0, 3.0, 4.0, 5.0, 6.0, 7.0]), (99, 140 / 6)],
    )


def test_comfort_index_is_computed_exactly(spark):
    cases = [(30, 40), (15.5, 90), (20, None)]
    staged_df = make_staged_df(
        spark,
        *(make_observation("Alda", time_at(), t, humidity_pct=h) for t, h in cases),
    )
    comfort = collect_sorted(series.comfort(staged_df), "id", "comfort_index")
    assert comfort == [Decimal("24.89"), Decimal("15.45"), None]


def test_daily_means_round_half_away_from_zero(spark):
    readings = [
        (time_at(0), 1.01),
        (time_at(0, 23.9), 1.02),
        (time_at(1), -1.01),
        (time_at(1), -1.02),
        (None, None),
    ]
    totals_df = day_totals(
        make_staged_df(
            spark, *(make_observation("Alda", *reading) for reading in readings)
        )
    )
    assert collect_by_key(
        daily.daily_summary(totals_df), "weather_date", "avg_temperature_c"
    ) == {
        time_at(0).date(): Decimal("1.02"),
        time_at(1).date(): Decimal("-1.02"),
        None: None,
    }


def test_large_group_mean_avoids_double_rounding(spark):
    mean_below_midpoint = rounded_ratio(
        lit(Decimal("499999999.99")), lit(100_000_000_000)
    )
    assert spark.range(1).select(mean_below_midpoint).first()[0] == 0


def test_days_are_classified_by_rounded_means_in_priority_order(spark):
    def make_day_rows(city, count, **overrides):
        return [
            make_observation(city, time_at(), **{"temperature_c": 31, **overrides})
            for _ in range(count)
        ]

    staged_df = make_staged_df(
        spark,
        *make_day_rows("Overcast", 1, clouds_pct=81, weather_main="Rain"),
        *make_day_rows("Nearly overcast", 249, clouds_pct=80),
        *make_day_rows("Nearly overcast", 1, clouds_pct=81),
        *make_day_rows("Nearly always wet", 199, weather_main="Rain"),
        *make_day_rows("Nearly always wet", 1),
        *make_day_rows("Warm", 1, temperature_c=30),
        *make_day_rows("Unknown", 1, temperature_c=None),
    )
    assert collect_by_key(
        daily.day_types(day_totals(staged_df)), "city_name", "weather_type"
    ) == {
        "Overcast": "Cloudy",
        "Nearly overcast": "Hot",
        "Nearly always wet": "Rainy",
        "Warm": "Normal",
        "Unknown": "Normal",
    }


def test_rankings_sort_null_means_first_and_break_ties_by_name(spark):
    max_temperatures = {"bree": 20, "Cael": 20, "Dorn": 25, "Erle": None}
    staged_df = make_staged_df(
        spark,
        *(
            make_observation(city, time_at(), temp_max_c=temp_max)
            for city, temp_max in max_temperatures.items()
        ),
    )
    ranking = rankings.hottest_cities(city_totals(staged_df))
    assert collect_sorted(ranking, "rank_no", "city_name") == [
        "Erle",
        "Dorn",
        "Cael",
        "bree",
    ]


def test_day_totals_roll_up_to_city_totals(spark, awkward_data):
    staged_df = stage_observations(raw_observations(spark, awkward_data))
    assert_same_rows(
        city_totals_from_days(day_totals(staged_df)), city_totals(staged_df)
    )
