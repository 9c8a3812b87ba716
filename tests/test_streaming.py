"""Test that streaming jobs recover from a crash without losing or duplicating rows."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.sources.cities import spanish_cities
from skyledger.sources.inputs import api_responses, city_geo, raw_observations
from skyledger.streaming import jobs, sql
from skyledger.streaming.arrival import OutOfOrderBatchError, RiskAlertsJob
from skyledger.streaming.replay import split_into_batches
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import assert_matches_sql, collect_by_key
from tests.failing import PowerCut

EXPECTED_SQL_BY_JOB = {
    "ingest": sql.STREAM_INGEST_RESPONSES,
    "daily-summary": sql.STREAM_DAILY_SUMMARY,
    "risk-board": sql.STREAM_CITIES_AT_RISK,
    "risk-alerts": sql.STREAM_RISK_ALERTS,
    "running-anomalies": sql.STREAM_RUNNING_ANOMALIES,
    "closed-days": sql.STREAM_CLOSED_DAYS,
}


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, folder, awkward_data, name
):
    job = jobs.create_job(name, folder / "job", "month", city_geo(spark, awkward_data))
    landing_dir = folder / "landing"
    if name == "ingest":
        first_batch, second_batch = split_into_batches(
            api_responses(spark, awkward_data), "fetched_at", 2
        )
        second_batch = second_batch.union(first_batch)
    else:
        first_batch, second_batch = split_into_batches(
            raw_observations(spark, awkward_data), "ingestion_timestamp", 2
        )

    def apply_then_fail(batch_no, batch):
        job.apply(batch_no, batch)
        raise PowerCut

    first_batch.write.parquet(landing_dir.path)
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        replace(job, apply=apply_then_fail).start(landing_dir).awaitTermination()
    second_batch.write.mode("append").parquet(landing_dir.path)
    job.start(landing_dir).awaitTermination()
    assert_matches_sql(job.read(), EXPECTED_SQL_BY_JOB[name], awkward_data)


def test_out_of_order_batch_fails_before_writing_alerts(spark, folder):
    job = RiskAlertsJob(folder)
    job.apply(0, make_input_df(spark, [make_observation("Alda", time_at(1), 40, id=5)]))
    job.apply(1, make_input_df(spark, []))
    with pytest.raises(OutOfOrderBatchError, match="batch 2 holds id 4.* but id 5"):
        job.apply(
            2,
            make_input_df(
                spark,
                [
                    make_observation("Bree", time_at(1), 40, id=4),
                    make_observation("Bree", time_at(2), 40),
                ],
            ),
        )
    job.apply(2, make_input_df(spark, [make_observation("Bree", time_at(1), 40, id=6)]))
    assert collect_by_key(job.read(), "id", "city_name") == {5: "Alda", 6: "Bree"}


def test_risk_board_adds_and_removes_cities_and_ignores_late_rows(spark, folder):
    job = jobs.risk_board(folder / "job", spanish_cities(spark))
    landing_dir = folder / "landing"

    def write_batch(*rows):
        make_input_df(spark, rows).coalesce(1).write.mode("append").parquet(
            landing_dir.path
        )

    write_batch(
        make_observation("Vigo", time_at(1), 40),
        make_observation("Elche", time_at(1), 40),
        make_observation("Palma", time_at(1), 20),
    )
    query = job.start(landing_dir, interval="0 seconds")
    try:
        query.processAllAvailable()
        assert collect_by_key(job.read(), "city_name", "risk_level") == {
            "Vigo": 3,
            "Elche": 3,
        }
        write_batch(
            make_observation("Vigo", time_at(2), 20),
            make_observation("Elche", time_at(0), 20),
            make_observation("Palma", time_at(2), 36),
        )
        query.processAllAvailable()
        assert collect_by_key(job.read(), "city_name", "risk_level") == {
            "Elche": 3,
            "Palma": 3,
        }
    finally:
        query.stop()
