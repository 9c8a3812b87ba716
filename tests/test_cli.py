"""End-to-end tests that run CLI commands in sequence on a warehouse, using synthetic responses."""

import shlex

import pytest

from skyledger.catalogue import get_all_queries
from skyledger.cli import BAD_INPUT, CHECKS_FAILED, main
from skyledger.sources.database import EMBEDDED_URL, SETTING_PREFIX, Database
from skyledger.sources.files import Folder
from skyledger.streaming import jobs
from tests.building import time_at, make_observation, make_response, write_tables
from tests.comparing import collect_by_key


@pytest.fixture
def data(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        raw_observations=[
            make_observation("Vigo", time_at(), 12),
            make_observation("Vigo", time_at(), 14),
            make_observation("Elche", time_at(), 20),
        ],
        api_responses=[
            make_response(1, {"name": "Elche", "dt": 1720000000, "main": {"temp": 38}}),
            make_response(2, "<html>Busy</html>"),
        ],
    )


@pytest.fixture
def run(spark, catalog):
    return lambda command: main(shlex.split(command), spark)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [line[0] for line in lines if len(line) == 2] == list(get_all_queries())


def test_query_writes_result_as_parquet(spark, run, data, tmp_path):
    assert run(f"query city_list --data {data} --output {tmp_path}/out") == 0
    city_positions = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out"), "city_name", "list_no"
    )
    assert city_positions == {"Elche": 1, "Vigo": 2}


@pytest.mark.parametrize("command", ["transform", "marts", "check", "catch-up"])
def test_missing_warehouse_exits_with_bad_input(run, tmp_path, capsys, command):
    assert run(f"{command} --warehouse {tmp_path}/nowhere") == BAD_INPUT
    assert "no raw table" in capsys.readouterr().err


def test_pipeline_runs_from_ingestion_to_database_export(
    spark, run, data, tmp_path, configure, capsys
):
    configure(SETTING_PREFIX + "url", EMBEDDED_URL)
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    for command in (
        f"import-history --source {data}/raw_observations.parquet --grain month",
        f"daily --run monday --landing {data}/api_responses.parquet --deduplicated",
        "dashboard",
        "export --schema exported",
        f"archive --target {tmp_path}/archive --month 2024-03-15",
    ):
        assert run(f"{command} {warehouse_arg}") == 0
    assert Database(EMBEDDED_URL).read(spark, "exported.temperature_trend").count() == 3
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 4

    assert run(f"check {warehouse_arg}") == CHECKS_FAILED
    assert "repeated_reading" in capsys.readouterr().out
    statement = "select city_name from dashboard.risk_map union select reason from raw.quarantine"
    assert run(f"sql '{statement}' {warehouse_arg}") == 0
    output = capsys.readouterr().out
    assert "Elche" in output and "bad_json" in output and "Vigo" not in output


def test_marts_accepts_custom_source_lookup_and_target_schemas(
    spark, run, data, tmp_path
):
    source_arg, target_arg = (
        f"--warehouse {tmp_path}/{name}" for name in ("first", "second")
    )
    assert (
        run(f"import-history {source_arg} --source {data}/raw_observations.parquet")
        == 0
    )
    assert run(f"clean {source_arg} --target-schema tidy") == 0
    input_args = f"--source-table tidy.clean_observations --city-geo {tmp_path}/first/clean/city_geo"
    assert (
        run(
            f"marts {target_arg} {input_args} --target-schema trial --mart-schema shown"
        )
        == 0
    )
    assert spark.table("trial.stg_weather").count() == 2
    latest = collect_by_key(
        spark.table("shown.weather_latest_by_city"), "city_name", "temperature_c"
    )
    assert latest == {"Vigo": 14, "Elche": 20}


def test_ingested_responses_can_be_deduplicated_in_the_database(
    spark, run, data, tmp_path, configure
):
    configure(SETTING_PREFIX + "url", EMBEDDED_URL)
    landing_arg = f"--landing {data}/api_responses.parquet"
    assert (
        run(
            f"ingest-database --warehouse {tmp_path}/warehouse {landing_arg} --table fed"
        )
        == 0
    )
    assert run("transform-database --source fed --target fed_once") == 0
    deduplicated_df = Database(EMBEDDED_URL).read(spark, "fed_once")
    assert collect_by_key(deduplicated_df, "city_name", "temperature_c") == {
        "Elche": 38
    }


def test_stream_processes_available_files_and_terminates(spark, run, data, tmp_path):
    spark.read.parquet(f"{data}/raw_observations.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    assert (
        run(f"stream deduplicate --folder {tmp_path}/job --landing {tmp_path}/landing")
        == 0
    )
    deduplicated_df = jobs.deduplicate(Folder(spark, f"{tmp_path}/job")).read()
    assert collect_by_key(deduplicated_df, "city_name", "temperature_c") == {
        "Vigo": 14,
        "Elche": 20,
    }
