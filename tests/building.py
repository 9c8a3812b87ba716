"""Builders for small test input tables. All names, readings and payloads are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

START = datetime(2024, 3, 1)

SCHEMAS = {
    "raw_observations": schemas.RAW_OBSERVATIONS,
    "api_responses": schemas.API_RESPONSES,
    "city_geo": schemas.CITY_GEO,
    "tracked_cities": schemas.TRACKED_CITIES,
    "daily_runs": schemas.DAILY_RUNS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.MEASURE_TYPE: pa.decimal128(10, 2),
    schemas.COORDINATE_TYPE: pa.decimal128(7, 4),
}
_ids = itertools.count(1)


def time_at(days: float = 0, hours: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(days=days, hours=hours, seconds=seconds)


def make_observation(
    city: str, observed_at: datetime | None, temperature: float | None = None, **columns
) -> dict:
    """Build a raw observation, defaulting to the next id and a one-minute ingestion delay."""
    return {
        "id": next(_ids),
        "city_name": city,
        "api_timestamp": observed_at,
        "ingestion_timestamp": (observed_at or START) + timedelta(minutes=1),
        "temperature_c": temperature,
        **columns,
    }


def make_response(response_id: int, body: str | dict | None, **columns) -> dict:
    """Build an API response row. A dict body is serialized as JSON."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "requested_city": "Alda",
        "fetched_at": time_at(seconds=response_id),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **columns,
    }


def make_city_geo_row(city_key: str, lat: float, lon: float) -> dict:
    """Build a row for the `city_geo` lookup table."""
    return {"city_key": city_key, "lat": lat, "lon": lon, "country_code": "XA"}


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the given input table.

    Missing columns are filled with nulls, and floats are converted to decimals.
    """
    rows, columns = list(rows), {}
    for column in SCHEMAS[table].split(", "):
        name, data_type = column.split()
        arrow_type, values = _ARROW_TYPES[data_type], [row.get(name) for row in rows]
        if pa.types.is_decimal(arrow_type):
            values = [
                None if v is None else Decimal(f"{v:.{arrow_type.scale}f}")
                for v in values
            ]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_input_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "raw_observations"
) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names), schema
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)
