"""Tests for ML model accuracy on held-out data and for statistical fits against NumPy."""

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.models import feels_like, next_day, queries, seasons
from skyledger.models.multivariate import multivariate_anomalies
from skyledger.sources.inputs import raw_observations
from skyledger.sql import IS_RAIN, READINGS, RISK_LEVEL
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import assert_matches_sql, collect_by_key, connect_duckdb

DAILY_MEANS = f"""
    SELECT city_name, weather_date, avg(temperature_c) AS outcome
    FROM {READINGS} WHERE temperature_c BETWEEN -90 AND 60 GROUP BY ALL"""


def held_out_days_sql(daily_sql: str, columns: str) -> str:
    """Build SQL joining each of the last 28 days (`today`) to its previous day (`yesterday`)."""
    return f"""
        SELECT city_name, today.weather_date, {columns}
        FROM ({daily_sql}) today JOIN ({daily_sql}) yesterday USING (city_name)
        WHERE today.weather_date = yesterday.weather_date + 1
          AND today.weather_date > (SELECT max(api_timestamp)::DATE - 28 FROM raw_observations)"""


def table(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_temperature_forecast_beats_persistence_baseline(spark, large_data, folder):
    result = next_day.forecast_temperature(raw_observations(spark, large_data), folder)
    expected_sql = held_out_days_sql(
        DAILY_MEANS, "today.outcome AS actual_c, yesterday.outcome AS previous_c"
    )
    assert_matches_sql(result.drop("predicted_c"), expected_sql, large_data)

    pdf = result.toPandas()
    model_rmse = rmse(pdf.predicted_c - pdf.actual_c)
    assert model_rmse < rmse(pdf.previous_c - pdf.actual_c)
    (report_path,) = Path(folder.path, "quality").glob("*.json")
    assert json.loads(report_path.read_text())["rmse"] == pytest.approx(model_rmse)


def test_temperature_forecast_has_no_target_leakage(spark, small_data, folder):
    raw_df = raw_observations(spark, small_data)
    last_date = raw_df.agg(F.max("api_timestamp")).first()[0].date()
    temperature_offset = (col("api_timestamp").cast("date") == last_date).cast("int")
    perturbed_df = raw_df.withColumn(
        "temperature_c", col("temperature_c") + temperature_offset
    )

    def forecast_last_date(df, name):
        result = next_day.forecast_temperature(df, folder / name)
        return collect_by_key(
            result.where(col("weather_date") == last_date), "city_name", "predicted_c"
        )

    baseline = forecast_last_date(raw_df, "plain")
    assert baseline and forecast_last_date(perturbed_df, "warmer") == pytest.approx(
        baseline
    )


@pytest.mark.parametrize(
    ("query", "column", "happens", "least_area"),
    [
        (queries.predict_next_day_rain, "rained", IS_RAIN, 0.75),
        (queries.predict_next_day_risk, "at_risk", f"{RISK_LEVEL} > 1", 0.7),
    ],
    ids=["rain", "risk"],
)
def test_classifiers_meet_minimum_roc_auc_on_held_out_days(
    spark, large_data, query, column, happens, least_area
):
    result = query(spark, large_data)
    daily_sql = f"SELECT city_name, weather_date, bool_or({happens}) seen FROM {READINGS} GROUP BY ALL"
    expected_sql = held_out_days_sql(daily_sql, f"today.seen AS {column}")
    assert_matches_sql(result.drop("probability"), expected_sql, large_data)

    pdf = result.toPandas()
    assert pdf.probability.between(0, 1).all()
    positive_ranks = pdf.probability.rank()[pdf[column]]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(pdf) - len(positive_ranks)
    )
    assert roc_auc >= least_area


def test_feels_like_imputation_beats_air_temperature_baseline(spark, small_data):
    result = queries.impute_feels_like(spark, small_data)
    expected_sql = f"""
        SELECT id, city_name, temperature_c, feels_like_c FROM {READINGS}
        WHERE temperature_c BETWEEN -90 AND 60 AND humidity_pct BETWEEN 0 AND 100
          AND wind_speed_ms >= 0 AND (day(weather_date) % 5 = 0 OR feels_like_c IS NULL)"""
    assert_matches_sql(result.drop("predicted_c"), expected_sql, small_data)

    pdf = result.drop("city_name").toPandas().astype(float)
    assert pdf.predicted_c.notna().all()
    model_mae, baseline_mae = (
        (pdf[column] - pdf.feels_like_c).abs().mean()
        for column in ("predicted_c", "temperature_c")
    )
    assert model_mae <= baseline_mae / 2


def test_feels_like_imputation_is_robust_to_outliers(spark, folder):
    random = np.random.default_rng(0)
    observations = []
    for hour in range(2000):
        air_temp, humidity, wind = random.uniform((-10, 10, 0), (40, 100, 20))
        apparent_temp = air_temp + 0.03 * humidity - 0.7 * wind
        if time_at(hours=hour).day % 5 and hour % 10 == 0:
            apparent_temp, wind = [
                (apparent_temp + 273.15, wind),
                (9e6, wind),
                (apparent_temp, 5e5),
            ][hour % 3]
        measures = {
            "feels_like_c": apparent_temp,
            "humidity_pct": int(humidity),
            "wind_speed_ms": wind,
        }
        observations.append(
            make_observation("Alda", time_at(hours=hour), air_temp, **measures)
        )
    estimates = feels_like.impute_feels_like(make_input_df(spark, observations), folder)
    pdf = estimates.drop("city_name").toPandas().astype(float)
    baseline_mae = (pdf.temperature_c - pdf.feels_like_c).abs().mean()
    assert (pdf.predicted_c - pdf.feels_like_c).abs().mean() <= baseline_mae / 5


def test_climate_clusters_are_compact_and_assign_cities_to_nearest_centroid(
    spark, large_data
):
    result = queries.climate_clusters(spark, large_data)
    expected_sql = f"""
        SELECT city_name, avg(temperature_c) AS mean_temperature, avg(humidity_pct) mean_humidity,
               avg(wind_speed_ms) AS mean_wind, avg(clouds_pct) AS mean_clouds
        FROM {READINGS}
        WHERE temperature_c BETWEEN -90 AND 60
          AND humidity_pct IS NOT NULL AND wind_speed_ms IS NOT NULL AND clouds_pct IS NOT NULL
        GROUP BY city_name HAVING count(*) >= 30"""
    assert_matches_sql(result.drop("cluster_no"), expected_sql, large_data)

    pdf = result.toPandas()
    means = pdf.filter(like="mean_").to_numpy()
    labels = pdf.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert np.square(points - centroids[labels]).sum() <= 0.65 * np.square(points).sum()


def test_seasonal_baseline_matches_least_squares_fit(spark, small_data):
    expected = {}
    for city, days in table(small_data, DAILY_MEANS).groupby("city_name"):
        if len(days) >= 90:
            angle = 2 * np.pi * (days.weather_date - pd.Timestamp(0)).dt.days / 365.25
            design_matrix = np.column_stack(
                [np.ones(len(days)), np.cos(angle), np.sin(angle)]
            )
            coefficients = np.linalg.lstsq(design_matrix, days.outcome)[0]
            fit_summary = (
                len(days),
                *coefficients,
                rmse(design_matrix @ coefficients - days.outcome),
            )
            expected[city] = pytest.approx(fit_summary, abs=1e-6)
    fitted = {
        row[0]: row[1:]
        for row in queries.seasonal_baseline_fit(spark, small_data).collect()
    }
    assert expected and fitted == expected


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_anomaly_scores_match_squared_mahalanobis_distances(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    columns = "id, city_name, temperature_c, humidity_pct, wind_speed_ms"
    readings = table(data_dir, f"SELECT {columns} FROM {READINGS}").dropna()
    for _, city_pdf in readings.groupby("city_name"):
        values = city_pdf.iloc[:, 2:].to_numpy(float)
        if len(city_pdf) >= 30 and np.ptp(values, axis=0).all():
            z_scores = (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)
            scores = (z_scores @ np.linalg.inv(np.corrcoef(values.T)) * z_scores).sum(
                axis=1
            )
            expected.update(zip(city_pdf.id[scores > 16], scores[scores > 16]))
    scores = collect_by_key(
        queries.multivariate_anomalies(spark, data_dir), "id", "score"
    )
    assert expected and scores == pytest.approx(expected)


def test_city_with_constant_or_collinear_feature_is_not_scored(spark):
    wind_speeds = [n % 7 for n in range(90)] + [80]
    rows = [
        make_observation(
            city, time_at(n), temperature, humidity_pct=40 + n % 11, wind_speed_ms=wind
        )
        for n, wind in enumerate(wind_speeds)
        for city, temperature in (("Stuck", 0.1), ("Twin", 2 * wind), ("Sound", n % 5))
    ]
    anomalies = multivariate_anomalies(make_input_df(spark, rows))
    assert collect_by_key(anomalies, "city_name", "wind_speed_ms") == {"Sound": 80}


def test_every_city_gets_seven_day_forecast_with_widening_prediction_interval(
    spark, small_data
):
    last_days = (
        table(small_data, DAILY_MEANS).groupby("city_name").weather_date.max().dt.date
    )
    forecasts = queries.forecast_week_ahead(spark, small_data).toPandas()
    assert set(forecasts.city_name) == set(last_days.index)
    for city, city_pdf in forecasts.sort_values("horizon_days").groupby("city_name"):
        last_day: date = last_days[city]
        assert list(city_pdf.forecast_date) == [
            last_day + timedelta(n) for n in range(1, 8)
        ]
        assert city_pdf.predicted_c.between(
            city_pdf.lower_c, city_pdf.upper_c, inclusive="neither"
        ).all()
        assert (city_pdf.upper_c - city_pdf.lower_c).round(9).is_monotonic_increasing


def test_week_ahead_forecast_beats_persistence_with_expected_interval_coverage(
    spark, large_data
):
    horizons = queries.forecast_week_ahead_backtest(spark, large_data).toPandas()
    assert sorted(horizons.horizon_days) == list(range(1, 8))
    assert horizons.rmse_c.mean() < horizons.no_change_rmse_c.mean()
    assert horizons.share_in_band.mean() == pytest.approx(0.8, abs=0.1)


def test_backtest_includes_city_with_no_data_at_forecast_origin(spark):
    days_by_city = {"Steady": range(11), "Patchy": [0, 1, 5]}
    observations = [
        make_observation(city, time_at(day), 10)
        for city, days in days_by_city.items()
        for day in days
    ]
    horizons = (
        seasons.week_ahead_backtest(make_input_df(spark, observations))
        .orderBy("horizon_days")
        .collect()
    )
    counts = [(row.forecast_count, row.unscored_count) for row in horizons]
    assert counts == [(1, 1)] * 3 + [(2, 0)] + [(1, 1)] * 3
