"""Shared keys, ordering and deduplication rules for observations.

A *reading* is identified by city and api_timestamp. The raw table may hold several records for one
reading, in which case the most recently ingested is used. City names are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, max_by, struct

from skyledger.functions.times import weather_date
from skyledger.operators.newest import last_per_key
from skyledger.operators.slices import Slices
from skyledger.schemas import OBSERVATION_COLUMNS, raw_schema

CITY_KEY = ("city_name",)
CITY_DAY_KEY = ("city_name", "weather_date")
READING_KEY = ("city_name", "api_timestamp")
ARRIVAL_ORDER = ("ingestion_timestamp", "id")

# `READING_KEY` reordered for grouping. Spark uses sort-based aggregation here, which is much
# faster when the first column has high cardinality.
READING_GROUP_KEY = ("api_timestamp", "city_name")

_FIRST_MEASURE = OBSERVATION_COLUMNS.index("temperature_c")
_IDENTITY = OBSERVATION_COLUMNS[:_FIRST_MEASURE]
_MEASURES = OBSERVATION_COLUMNS[_FIRST_MEASURE:]
DEDUPLICATED_SCHEMA = (
    f"{raw_schema(*_IDENTITY)}, weather_date date, {raw_schema(*_MEASURES)}"
)


def time_order() -> list[Column | str]:
    """Return sort keys for ascending api_timestamp, nulls last, with ties broken by arrival."""
    return [isnull("api_timestamp"), "api_timestamp", *ARRIVAL_ORDER]


def filter_dated(raw_df: DataFrame) -> DataFrame:
    """Keep records with a non-null city_name and api_timestamp."""
    return raw_df.filter("city_name is not null and api_timestamp is not null")


def with_weather_date(raw_df: DataFrame) -> DataFrame:
    """Project to the deduplicated table's schema, adding weather_date and dropping the payload."""
    return raw_df.select(*_IDENTITY, weather_date(), *_MEASURES)


def deduplicate(raw_df: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each reading, with its weather_date.

    A city's records with a null api_timestamp count as one reading.
    """
    latest_df = last_per_key(
        raw_df.select(*OBSERVATION_COLUMNS), READING_GROUP_KEY, ARRIVAL_ORDER
    )
    return with_weather_date(latest_df)


def latest_per_city(raw_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each city's last record by `time_order`, plus `aggregates` over all its records."""
    return last_per_key(raw_df, CITY_KEY, time_order(), *aggregates)


def deduplicate_readings(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `READING_KEY` and `columns` from each reading's latest record, excluding null keys."""
    latest_record = max_by(struct(*columns), struct(*ARRIVAL_ORDER)).alias("_last")
    return (
        filter_dated(raw_df)
        .groupBy(*READING_GROUP_KEY)
        .agg(latest_record)
        .select(*READING_KEY, "_last.*")
    )


def reading_slices(raw_df: DataFrame) -> Slices:
    """Compute time-range slices of each city's readings without deduplicating first."""
    return Slices(filter_dated(raw_df), CITY_KEY, ["api_timestamp"])
