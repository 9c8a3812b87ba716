"""DuckDB SQL queries that reproduce the results of the batch jobs."""

from collections.abc import Collection

from skyledger.functions.payload import PAYLOAD_PATHS
from skyledger.marts import sql as marts
from skyledger.plans.marts import MART_KEYS
from skyledger.quality.sql import DATA_QUALITY_CHECKS
from skyledger.schemas import RAW_TYPES
from skyledger.sql import (
    json_member,
    json_object,
    deduplicated_observations_sql,
    month_of,
)

_MARTS = {
    "anomaly_detection_temp_cities": (
        marts.ANOMALY_DETECTION_TEMP_CITIES,
        "temperature_c",
    ),
    "cities_at_risk": (marts.CITIES_AT_RISK, "risk_level"),
    "climate_comfort_index": (marts.CLIMATE_COMFORT_INDEX, "comfort_index"),
    "daily_temperature_variation": (
        marts.DAILY_TEMPERATURE_VARIATION,
        "abs(temp_change)",
    ),
    "days_extreme_heat": (marts.DAYS_EXTREME_HEAT, "temperature_c"),
    "extreme_days": (marts.EXTREME_DAYS, "max_temp"),
    "ranking_hot_cities": (marts.RANKING_HOT_CITIES, "avg_temp_max"),
    "temperature_trend": (marts.TEMPERATURE_TREND, "temp_7d_avg"),
    "weather_daily_summary": (marts.WEATHER_DAILY_SUMMARY, "avg_temperature_c"),
    "weather_latest_by_city": (marts.WEATHER_LATEST_BY_CITY, "temperature_c"),
    "weather_type_day": (marts.WEATHER_TYPE_DAY, "(weather_type <> 'Normal')::INTEGER"),
    "windiest_cities": (marts.WINDIEST_CITIES, "avg_wind"),
}

_FLATTENED = ", ".join(
    f"{json_member(path, RAW_TYPES[name])} AS {name}"
    for name, path in PAYLOAD_PATHS.items()
)
_HAS_BAD_VALUE = " OR ".join(
    f"({name} IS NULL AND json_type(doc, '$.{path}') <> 'NULL')"
    for name, path in PAYLOAD_PATHS.items()
)

PARSED_RESPONSES = f"""(
    SELECT *, fetched_at AS ingestion_timestamp, body AS raw_payload, response_id AS id,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN city_name IS NULL THEN 'no_name'
                WHEN {_HAS_BAD_VALUE} THEN 'bad_value' END AS reason
    FROM (SELECT *, {_FLATTENED}
          FROM (SELECT DISTINCT *, {json_object("body")} AS doc FROM api_responses)))"""

INGEST_RESPONSES = f"""
    SELECT response_id, {", ".join(RAW_TYPES)} FROM {PARSED_RESPONSES} WHERE reason IS NULL"""

INGEST_REJECTS = f"""
    SELECT response_id, run_id, requested_city, http_status, body, reason
    FROM {PARSED_RESPONSES} WHERE reason IS NOT NULL"""

INGEST_RESTART = f"""
    SELECT run_id, scheduled_at, delivered_rows,
           count(*) - count(reason) AS appended_rows, count(reason) AS rejected_rows,
           count(DISTINCT city_name) FILTER (reason IS NULL) AS city_count
    FROM {PARSED_RESPONSES}
    JOIN (SELECT run_id, count(*) AS delivered_rows FROM api_responses GROUP BY 1) USING (run_id)
    LEFT JOIN daily_runs USING (run_id)
    GROUP BY ALL"""

TRANSFORM_OBSERVATIONS = f"SELECT * FROM {deduplicated_observations_sql()}"


def _mart_subquery(mart_sql: str) -> str:
    """Wrap a mart's SQL in a subquery that reads from the relation `source`."""
    return f"({mart_sql.replace('raw_observations', 'source')})"


def control_totals(mart_names: Collection[str] = _MARTS) -> str:
    """Return the control totals query for the given marts, built from the relation `source`."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS mart, count(*) AS row_count, count(DISTINCT city_name) AS city_count,
                   sum({measure})::DOUBLE AS measure_sum FROM {_mart_subquery(mart_sql)}"""
        for name, (mart_sql, measure) in _MARTS.items()
        if name in mart_names
    )


BUILD_MARTS = f"WITH source AS (FROM raw_observations) {control_totals()}"

BUILD_MARTS_DEDUPLICATED = (
    f"WITH source AS MATERIALIZED {deduplicated_observations_sql()} {control_totals()}"
)

WITH_GROWN_SOURCE = f"""
    WITH source AS MATERIALIZED (
        FROM raw_observations
        UNION ALL BY NAME
        SELECT * EXCLUDE (response_id) REPLACE (
            (SELECT coalesce(max(id), 0) FROM raw_observations)
                + row_number() OVER (ORDER BY response_id) AS id)
        FROM ({INGEST_RESPONSES}))"""

_LAYERS = [
    ("raw", "ingest", "source"),
    ("intermediate", "transform", deduplicated_observations_sql("source")),
    *(
        (name, "marts", _mart_subquery(mart_sql))
        for name, (mart_sql, _) in _MARTS.items()
    ),
]

DAILY_RUN = WITH_GROWN_SOURCE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{stage}' AS stage, count(*) AS row_count,
           count(DISTINCT city_name) AS city_count FROM {relation}"""
    for name, stage, relation in _LAYERS
)

DAILY_RUN_RESTART = f"""{WITH_GROWN_SOURCE}
    SELECT sizes.*, latest.api_timestamp, latest.temperature_c, risk_level
    FROM (SELECT city_name, count(*) AS raw_rows,
                 count(DISTINCT [api_timestamp]) AS intermediate_rows,
                 count(DISTINCT [api_timestamp::DATE]) AS summary_rows
          FROM source GROUP BY city_name) sizes
    JOIN {_mart_subquery(marts.WEATHER_LATEST_BY_CITY)} latest USING (city_name)
    LEFT JOIN {_mart_subquery(marts.CITIES_AT_RISK)} USING (city_name)"""


def _mart_checks(mart_name: str) -> str:
    return f"""(
        WITH mart AS {_mart_subquery(_MARTS[mart_name][0])}
        SELECT check_name, checked_rows, failed_rows, failed_rows = 0 AS passed
        FROM (SELECT count(*) AS checked_rows,
                     count(*) - count(DISTINCT row({", ".join(MART_KEYS[mart_name])})) AS repeated_key,
                     count(*) - (SELECT count(*) FROM mart WHERE COLUMNS(*) IS NOT NULL)
                         AS missing_value,
                     count(*) FILTER (lower(city_name) NOT IN (SELECT city_key FROM city_geo))
                         AS unknown_city
              FROM mart)
        UNPIVOT (failed_rows FOR check_name IN (repeated_key, missing_value, unknown_city)))"""


_REPORTS = {
    name: (
        _mart_checks(name)
        if stage == "marts"
        else f"({DATA_QUALITY_CHECKS.replace('raw_observations', relation)})"
    )
    for name, stage, relation in _LAYERS
}
_ALL_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM {report_sql}"
    for name, report_sql in _REPORTS.items()
)

DAILY_RUN_CHECKS = f"""{WITH_GROWN_SOURCE}
    SELECT *, bool_and(passed) OVER () AS run_passed FROM ({_ALL_REPORTS})"""


def _comparison_sql(
    mart_name: str, warehouse: str, schema: str, left: str, right: str
) -> str:
    """Return SQL comparing a mart built from the relation `left` with one built from `right`."""
    key_cols = ", ".join(MART_KEYS[mart_name])
    mart_sql = _MARTS[mart_name][0]
    if mart_name == "temperature_trend":
        mart_sql = (
            f"SELECT * REPLACE (round(temp_7d_avg, 6) AS temp_7d_avg) FROM ({mart_sql})"
        )
    return f"""(
        WITH own AS ({mart_sql.replace("raw_observations", left)}),
             other AS ({mart_sql.replace("raw_observations", right)})
        SELECT '{warehouse}' AS warehouse, '{mart_name}' AS mart, '{schema}' AS schema_name,
               (SELECT count(*) FROM own) AS row_count, count(*) AS unmatched_rows,
               (SELECT count(*) FROM (FROM own EXCEPT FROM other)) - count(*) AS differing_rows
        FROM (SELECT {key_cols} FROM own EXCEPT SELECT {key_cols} FROM other))"""


COMPARE_WAREHOUSES = (
    f"WITH source AS MATERIALIZED {deduplicated_observations_sql()} "
    + " UNION ALL ".join(
        _comparison_sql(name, *comparison_args)
        for name in _MARTS
        for comparison_args in (
            ("live", "live_marts", "raw_observations", "source"),
            ("trial", "trial", "source", "raw_observations"),
        )
    )
)

ARCHIVE_RAW_BY_MONTH = f"""
    SELECT {month_of("ingestion_timestamp")} AS month_start, count(*) AS row_count,
           min(id) AS min_id, max(id) AS max_id, count(DISTINCT city_name) AS city_count,
           coalesce(sum(strlen(raw_payload)), 0)::BIGINT AS payload_bytes
    FROM raw_observations GROUP BY ALL"""

PAYLOAD_FIELD_BACKFILL = f"""
    SELECT id, city_name,
           {json_member("id", "bigint")} AS place_id,
           {json_member("coord.lat", "decimal(7,4)")} AS payload_lat,
           {json_member("coord.lon", "decimal(7,4)")} AS payload_lon,
           {json_member("wind.deg", "int")} AS wind_deg,
           {json_member("wind.gust", "decimal(10,2)")} AS wind_gust_ms,
           {json_member("rain.1h", "decimal(10,2)")} AS rain_1h_mm,
           {json_member("visibility", "int")} AS visibility_m,
           api_timestamp + to_seconds({json_member("timezone", "decimal(16,6)")}) AS local_timestamp
    FROM (SELECT *, {json_object("raw_payload")} AS doc FROM raw_observations)"""
