"""Tests for the daily run's settings validation and quality checks, using synthetic responses."""

from dataclasses import replace

import pytest

from skyledger.plans import daily
from skyledger.settings import MissingSettingError
from tests.building import time_at, make_response, write_tables


@pytest.fixture
def settings(tmp_path, warehouse) -> daily.DailySettings:
    body = {"name": "Madrid", "dt": 0, "main": {"temp": 40}}
    data_dir = write_tables(
        tmp_path / "data",
        api_responses=[make_response(1, body), make_response(2, body)],
    )
    return daily.DailySettings(
        "monday", warehouse.root.path, f"{data_dir}/api_responses.parquet"
    )


def test_settings_are_validated_before_any_write(spark, settings, warehouse):
    with pytest.raises(MissingSettingError, match="run, landing"):
        daily.run_daily(spark, replace(settings, run="", landing=None))
    assert not warehouse.root.names()


@pytest.mark.parametrize("pulls", [0, 2])
def test_final_stage_checks_every_layer_and_writes_report(
    spark, settings, tmp_path, pulls
):
    body = {"name": "Atlantis", "dt": 0, "main": {"temp": 20}}
    responses = [make_response(n, body, fetched_at=time_at()) for n in range(pulls)]
    landing_path = (
        write_tables(tmp_path / "landed", api_responses=responses)
        + "/api_responses.parquet"
    )
    warehouse = daily.run_daily(
        spark, replace(settings, landing=landing_path, checks=True)
    )

    report = {row[:2]: row for row in spark.table(daily.REPORT_TABLE).collect()}
    assert len(report) == 58
    assert {row.run_passed for row in report.values()} == {not pulls}
    assert daily.has_failed_checks(warehouse, settings.run) == bool(pulls)
    expected = {
        ("raw", "repeated_reading"): (2, 1),
        ("intermediate", "repeated_reading"): (1, 0),
        ("temperature_trend", "missing_value"): (2, 0),
        ("daily_temperature_variation", "missing_value"): (2, 1),
        ("windiest_cities", "unknown_city"): (1, 1),
        ("cities_at_risk", "repeated_key"): (0, 0),
    }
    assert not pulls or {check: report[check][2:4] for check in expected} == expected
