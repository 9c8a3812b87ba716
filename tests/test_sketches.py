"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from skyledger.sketches import queries
from tests.comparing import connect_duckdb


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(
    data_dir: str, sql: str, key_length: int = 1
) -> dict[tuple, tuple]:
    with connect_duckdb(data_dir) as connection:
        return {
            row[:key_length]: row[key_length:] for row in connection.sql(sql).fetchall()
        }


def test_temperature_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    exact_by_city = query_exact_results(
        data_dir,
        """SELECT city_name, list(temperature_c ORDER BY temperature_c)
           FROM raw_observations WHERE temperature_c IS NOT NULL GROUP BY ALL""",
    )
    for row in queries.approx_temperature_percentiles(spark, data_dir).collect():
        (values,) = exact_by_city.pop((row.city_name,))
        assert row.value_count == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values)
    assert not exact_by_city


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_by_period = query_exact_results(
        data_dir,
        """SELECT coalesce(month, 'all'), count(*), count(DISTINCT city_name),
                  count(DISTINCT (city_name, api_timestamp))
           FROM (SELECT *, strftime(ingestion_timestamp, '%Y-%m') AS month FROM raw_observations)
           GROUP BY ROLLUP (month)""",
    )
    for row in queries.approx_distinct_readings(spark, data_dir).collect():
        row_count, *distinct_counts = exact_by_period.pop((row.period,))
        assert row.row_count == row_count
        assert [row.approx_cities, row.approx_readings] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not exact_by_period


def test_wind_percentiles_are_within_one_percent(spark, data_dir):
    exact_by_country_month = query_exact_results(
        data_dir,
        """SELECT country_code, date_trunc('month', api_timestamp)::DATE,
                  list_sort(list(wind_speed_ms::DOUBLE))
           FROM raw_observations WHERE api_timestamp IS NOT NULL AND wind_speed_ms >= 0
           GROUP BY ALL""",
        key_length=2,
    )
    for row in queries.approx_wind_percentile_rollup(spark, data_dir).collect():
        (speeds,) = exact_by_country_month.pop((row.country_code, row.month_start))
        percentiles = [
            speeds[(percent * len(speeds) - 1) // 100] for percent in (50, 90, 99)
        ]
        assert row.value_count == len(speeds)
        assert [row.p50, row.p90, row.p99] == pytest.approx(percentiles, rel=0.01)
    assert not exact_by_country_month
