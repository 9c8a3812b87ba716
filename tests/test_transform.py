"""Test file-based and database deduplication, and maintenance of the raw table."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from skyledger.observations import deduplicate
from skyledger.plans.upkeep import ArchiveMismatchError, RawArchive
from skyledger.settings import MissingSettingError
from skyledger.sources.database import EMBEDDED_URL, Database
from skyledger.sources.inputs import SchemaMismatchError, validate_raw_schema
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import assert_same_rows, collect_sorted

OBSERVATIONS = [
    make_observation("Alda", time_at(1), 10, id=9, ingestion_timestamp=time_at(2)),
    make_observation("Alda", time_at(1), 11, id=1, ingestion_timestamp=time_at(3)),
    make_observation("Alda", time_at(1), None, id=2, ingestion_timestamp=time_at(3)),
    make_observation("Alda ", time_at(1), 12, id=3, weather_description=""),
    make_observation("Alda", None, 13, id=4),
    make_observation(
        "Alda", None, 14, id=5, ingestion_timestamp=time_at(40, seconds=0.000001)
    ),
]

# Dummy host and credentials, used only in tests.
POSTGRES_ENV = {
    "PGHOST": "db.example",
    "PGPORT": "5432",
    "PGDATABASE": "climate",
    "PGUSER": "loader",
    "PGPASSWORD": "made-up",
}


def test_deduplicate_keeps_latest_ingested_row_per_reading(spark):
    assert collect_sorted(
        deduplicate(make_input_df(spark, OBSERVATIONS)), "id", "id"
    ) == [2, 3, 5]


def test_cluster_does_not_fall_back_to_embedded_database(cluster):
    with pytest.raises(MissingSettingError, match="jdbc.url"):
        Database.configured_or_embedded(cluster, {})


def test_postgres_env_vars_configure_database_without_exposing_password(spark):
    database = Database.configured(spark, POSTGRES_ENV)
    assert Database.configured_or_embedded(spark, POSTGRES_ENV) == database
    assert database.url.startswith("jdbc:postgresql://db.example:5432/climate")
    assert database.password == "made-up" and "made-up" not in repr(database)


def test_schema_validation_reports_all_mismatches(spark):
    invalid_df = (
        make_input_df(spark, OBSERVATIONS)
        .drop("id")
        .withColumn("clouds_pct", lit("few"))
    )
    with pytest.raises(
        SchemaMismatchError, match="id is missing; clouds_pct is string"
    ):
        validate_raw_schema(invalid_df)


def test_wide_database_decimals_are_cast_to_schema_precision(spark):
    raw_df = make_input_df(spark, OBSERVATIONS)
    wide_decimal_df = raw_df.withColumn(
        "temperature_c", col("temperature_c").cast("decimal(38,18)")
    )
    assert validate_raw_schema(wide_decimal_df).dtypes == raw_df.dtypes


@pytest.mark.parametrize("connections", [1, 4])
def test_jdbc_round_trip_preserves_rows_for_any_connection_count(spark, connections):
    database = Database(EMBEDDED_URL, connections=connections)
    raw_df = make_input_df(spark, OBSERVATIONS)
    database.overwrite(raw_df, "round_trip")
    stored_df = database.read(spark, "round_trip")
    assert stored_df.rdd.getNumPartitions() == connections
    assert_same_rows(stored_df, raw_df)


def test_rewriting_one_archive_month_preserves_other_partitions(spark, folder):
    raw_df = make_input_df(spark, OBSERVATIONS)
    archive = RawArchive(folder)
    archive.store(raw_df)
    original_files = set(Path(folder.path).rglob("*.parquet"))
    archive.store(raw_df, date(2024, 4, 15))
    untouched_files = original_files & set(Path(folder.path).rglob("*.parquet"))
    assert {file.parent.name for file in untouched_files} == {"month=2024-03-01"}
    assert_same_rows(archive.table.read(), raw_df)


def test_archive_with_missing_rows_raises_mismatch_error(spark, folder):
    archive = RawArchive(folder)
    with patch.object(archive.table, "overwrite"), pytest.raises(
        ArchiveMismatchError, match="2024-04"
    ):
        archive.store(make_input_df(spark, OBSERVATIONS))
