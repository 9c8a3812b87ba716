"""Data quality repairs: build the cleaned observations table and backfill the coordinate lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, struct, when

from skyledger.functions.weather import VALID_RANGES, null_if_out_of_range
from skyledger.observations import (
    ARRIVAL_ORDER,
    CITY_KEY,
    READING_GROUP_KEY,
    filter_dated,
)
from skyledger.operators.lookups import join_lookup
from skyledger.operators.newest import last_per_key
from skyledger.plans.upkeep import backfill_from_payloads
from skyledger.quality.names import name_variants
from skyledger.schemas import MEASURE_TYPE, OBSERVATION_COLUMNS
from skyledger.sources.warehouse import Warehouse

CLEAN_TABLE = "clean.observations"
QUARANTINE_TABLE = "clean.quarantine"
LOOKUP_TABLE = "clean.city_geo"

TEMPERATURE_COLUMNS = ("temperature_c", "feels_like_c", "temp_min_c", "temp_max_c")
ZERO_CELSIUS_IN_KELVIN = "273.15"


def _repair_temperature(column: str) -> Column:
    """Keep valid Celsius values, convert valid Kelvin values to Celsius, and null out the rest."""
    valid_range = VALID_RANGES["temperature_c"]
    candidates = (col(column), expr(f"{column} - {ZERO_CELSIUS_IN_KELVIN}"))
    return coalesce(
        *(when(value.between(*valid_range), value) for value in candidates)
    ).cast(MEASURE_TYPE)


def repair_measures(df: DataFrame) -> DataFrame:
    """Convert Kelvin, null out invalid values, swap inverted min/max, and count changes per row."""
    repairs = {name: _repair_temperature(name) for name in TEMPERATURE_COLUMNS}
    temp_min = repairs["temp_min_c"]
    temp_max = repairs["temp_max_c"]
    repairs |= {
        "temp_min_c": when(temp_min > temp_max, temp_max).otherwise(temp_min),
        "temp_max_c": when(temp_min > temp_max, temp_min).otherwise(temp_max),
        "wind_speed_ms": when(col("wind_speed_ms") >= 0, col("wind_speed_ms")),
        **{
            name: null_if_out_of_range(name)
            for name in ("humidity_pct", "clouds_pct", "pressure_hpa")
        },
    }
    change_count = sum(
        (~value.eqNullSafe(col(name))).cast("int") for name, value in repairs.items()
    )
    return df.withColumns({**repairs, "repaired_values": change_count})


def clean_observations(raw_df: DataFrame) -> DataFrame:
    """Standardize city names, keep the latest ingested row per reading, and repair its measures."""
    standard_names_df = name_variants(raw_df).select(*CITY_KEY, "standard_name")
    renamed_df = join_lookup(
        filter_dated(raw_df), standard_names_df, CITY_KEY, split_by=["id"]
    ).withColumns({"source_name": col("city_name"), "city_name": col("standard_name")})
    renamed_df = renamed_df.select(*OBSERVATION_COLUMNS, "source_name")
    return repair_measures(last_per_key(renamed_df, READING_GROUP_KEY, ARRIVAL_ORDER))


def replace_clean_table(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Quarantine rows with a null `api_timestamp`, then overwrite and return the clean table."""
    warehouse.replace(QUARANTINE_TABLE, raw_df.filter("api_timestamp is null"))
    return warehouse.replace(CLEAN_TABLE, clean_observations(raw_df))


def backfill_city_geo(raw_df: DataFrame, city_geo_df: DataFrame) -> DataFrame:
    """Add missing cities to `city_geo_df` using the most frequent coordinates in their payloads.

    `origin` distinguishes existing rows from backfilled ones. The country code is the most
    frequent one among the city's rows with those coordinates.
    """
    location_key = ["city_key", "lat", "lon"]
    has_country = col("country_code").isNotNull()
    top_country = F.min(when(has_country, struct(-col("count"), "country_code")))
    location_counts_df = (
        backfill_from_payloads(raw_df)
        .select(lower("city_name"), "payload_lat", "payload_lon", "country_code")
        .toDF(*location_key, "country_code")
        .groupBy(*location_key, "country_code")
        .count()
        .filter("abs(lat) <= 90 and abs(lon) <= 180")
        .groupBy(*location_key)
        .agg(
            F.sum("count").alias("votes"),
            top_country["country_code"].alias("country_code"),
        )
    )
    top_locations_df = last_per_key(
        location_counts_df, ["city_key"], ["votes", -col("lat"), -col("lon")]
    )
    backfilled_df = top_locations_df.drop("votes").join(
        city_geo_df, "city_key", "left_anti"
    )
    existing_df = city_geo_df.withColumn("origin", lit("lookup"))
    return existing_df.unionByName(backfilled_df.withColumn("origin", lit("payload")))
