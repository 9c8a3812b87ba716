"""Input table schemas. All timestamps are in UTC and stored without a time zone."""

MEASURE_TYPE = "decimal(10,2)"
METRIC_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
SUM_OF_SQUARES_TYPE = "decimal(38,4)"
COORDINATE_TYPE = "decimal(7,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

RAW_TYPES = {
    "id": "bigint",
    "city_name": "string",
    "country_code": "string",
    "api_timestamp": TIMESTAMP_TYPE,
    "ingestion_timestamp": TIMESTAMP_TYPE,
    "temperature_c": MEASURE_TYPE,
    "feels_like_c": MEASURE_TYPE,
    "temp_min_c": MEASURE_TYPE,
    "temp_max_c": MEASURE_TYPE,
    "pressure_hpa": "int",
    "humidity_pct": "int",
    "wind_speed_ms": MEASURE_TYPE,
    "weather_main": "string",
    "weather_description": "string",
    "clouds_pct": "int",
    "sunrise_ts": TIMESTAMP_TYPE,
    "sunset_ts": TIMESTAMP_TYPE,
    "raw_payload": "string",
}

OBSERVATION_COLUMNS = tuple(name for name in RAW_TYPES if name != "raw_payload")


def raw_schema(*columns: str) -> str:
    """Return the DDL schema for the given columns of the raw table."""
    return ", ".join(f"{name} {RAW_TYPES[name]}" for name in columns)


RAW_OBSERVATIONS = raw_schema(*RAW_TYPES)
API_RESPONSES = (
    f"response_id bigint, run_id bigint, requested_city string, fetched_at {TIMESTAMP_TYPE}, "
    "http_status int, body string"
)
CITY_GEO = f"city_key string, lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}, country_code string"
TRACKED_CITIES = "requested_city string, tracked_from date, tracked_until date"
DAILY_RUNS = (
    f"run_id bigint, scheduled_at {TIMESTAMP_TYPE}, started_at {TIMESTAMP_TYPE}"
)
