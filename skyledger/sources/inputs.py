"""Readers with explicit schemas for the five `<name>.parquet` input tables in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from skyledger import schemas


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only raw table: one row per successful API call, with its full payload."""
    path = table_path(data_dir, "raw_observations")
    return spark.read.schema(schemas.RAW_OBSERVATIONS).parquet(path)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read API responses that have not been ingested yet. These may contain duplicates."""
    return spark.read.schema(schemas.API_RESPONSES).parquet(
        table_path(data_dir, "api_responses")
    )


def city_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinate lookup, keyed by lowercase city name."""
    return spark.read.schema(schemas.CITY_GEO).parquet(table_path(data_dir, "city_geo"))


def tracked_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities that daily runs should request, with their tracking date ranges."""
    return spark.read.schema(schemas.TRACKED_CITIES).parquet(
        table_path(data_dir, "tracked_cities")
    )


def daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run schedule: one row per daily run."""
    return spark.read.schema(schemas.DAILY_RUNS).parquet(
        table_path(data_dir, "daily_runs")
    )


def validate_raw_schema(
    df: DataFrame, columns: Collection[str] = schemas.RAW_TYPES
) -> DataFrame:
    """Validate `columns` against the raw schema and select them, cast to their declared types.

    Raises `SchemaMismatchError` listing every column that is missing or has the wrong type. Measures
    accept any decimal type (e.g. an unconstrained NUMERIC read over JDBC) and are cast to scale 2.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name in columns:
        expected_type = schemas.RAW_TYPES[name]
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif expected_type == schemas.MEASURE_TYPE and isinstance(
            actual_types[name], DecimalType
        ):
            continue
        elif actual_types[name].simpleString() != expected_type:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"not a raw observation table: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"cast({name} as {schemas.RAW_TYPES[name]})" for name in columns)
    )
