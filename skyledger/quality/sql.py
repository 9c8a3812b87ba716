"""DuckDB SQL equivalents of the data quality reports."""

from skyledger.functions.payload import PAYLOAD_PATHS
from skyledger.schemas import RAW_TYPES
from skyledger.sql import (
    LATEST_INGESTION_FIRST,
    READINGS,
    json_member,
    json_object,
    month_of,
    rounded_mean,
)

_FAILED_ROWS = {
    "missing_time": "count(*) - count(api_timestamp)",
    "missing_temperature": "count(*) - count(temperature_c)",
    "repeated_reading": "count(*) - count(DISTINCT (city_name, api_timestamp))",
    "future_reading": "count(*) FILTER (api_timestamp > ingestion_timestamp)",
    "temperature_range": "count(*) FILTER (temperature_c NOT BETWEEN -90 AND 60)",
    "min_above_max": "count(*) FILTER (temp_min_c > temp_max_c)",
    "humidity_range": "count(*) FILTER (humidity_pct NOT BETWEEN 0 AND 100)",
    "clouds_range": "count(*) FILTER (clouds_pct NOT BETWEEN 0 AND 100)",
    "pressure_range": "count(*) FILTER (pressure_hpa NOT BETWEEN 850 AND 1100)",
    "negative_wind": "count(*) FILTER (wind_speed_ms < 0)",
    "unknown_city": "count(*) FILTER (lower(city_name) NOT IN (SELECT city_key FROM city_geo))",
}

_DOCUMENTS = f"(SELECT *, {json_object('raw_payload')} AS doc FROM raw_observations)"

DATA_QUALITY_CHECKS = " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count(*) AS checked_rows, {failed_rows_sql} AS failed_rows,
           {failed_rows_sql} = 0 AS passed
    FROM raw_observations""" for name, failed_rows_sql in _FAILED_ROWS.items())

SOURCE_FRESHNESS = """
    SELECT city_name, count(*) AS row_count, max(ingestion_timestamp) AS last_ingested_at,
           max(api_timestamp) AS last_reading_at,
           coalesce(last_reading_at < max(now) - INTERVAL 24 HOUR, true) AS is_stale,
           median(delay) / 1e6 AS median_delay_seconds, max(delay) / 1e6 AS max_delay_seconds,
           count(*) FILTER (delay > 86400e6) AS late_rows
    FROM (SELECT *, epoch_us(ingestion_timestamp) - epoch_us(api_timestamp) AS delay,
                 max(ingestion_timestamp) OVER () AS now
          FROM raw_observations)
    GROUP BY city_name"""

RUN_COVERAGE = """
    WITH expected AS (
        SELECT DISTINCT run_id, requested_city, scheduled_at
        FROM daily_runs JOIN tracked_cities
          ON scheduled_at::DATE BETWEEN coalesce(tracked_from, '-infinity')
                                    AND coalesce(tracked_until, 'infinity')
        WHERE run_id IN (SELECT run_id FROM api_responses))
    SELECT run_id, requested_city, scheduled_at, count(DISTINCT response_id) AS attempts,
           last(http_status ORDER BY fetched_at, response_id) AS last_status
    FROM expected LEFT JOIN api_responses USING (run_id, requested_city)
    GROUP BY ALL HAVING count(*) FILTER (http_status < 400) = 0"""

READING_GAPS = """
    SELECT city_name,
           lag(api_timestamp) OVER (PARTITION BY city_name ORDER BY api_timestamp) AS gap_start,
           api_timestamp AS gap_end, (gap_end::DATE - gap_start::DATE - 1)::INTEGER AS missing_days
    FROM raw_observations WHERE api_timestamp IS NOT NULL QUALIFY missing_days > 0"""

_MISMATCHED_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM {json_member(path, RAW_TYPES[name])}, '{name}', NULL)"
    for name, path in PAYLOAD_PATHS.items()
)

PAYLOAD_AUDIT = f"""
    SELECT * FROM (
        SELECT id, unnest(if(doc IS NULL, ['raw_payload'], [{_MISMATCHED_COLUMNS}])) column_name, city_name
        FROM {_DOCUMENTS})
    WHERE column_name IS NOT NULL"""

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH RECURSIVE nodes AS (
        SELECT id, ingestion_timestamp, '' AS path, doc::JSON AS node FROM {_DOCUMENTS}
        UNION ALL
        SELECT id, ingestion_timestamp,
               path || coalesce('.' || unnest(json_keys(node)), '[]'),
               unnest(if(json_type(node) = 'ARRAY', node -> '$[*]', node -> '$.*'))
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
    SELECT {month_of("ingestion_timestamp")} AS month_start, path[2:] AS json_path,
           CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(DISTINCT id) AS row_count, min(ingestion_timestamp) AS first_seen_at
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY') GROUP BY ALL"""

REPEATED_PULL_BIAS = f"""
    WITH pulls AS (
        SELECT *, row_number() OVER (reading ORDER BY {LATEST_INGESTION_FIRST}) = 1 AS wins,
               count(DISTINCT [temperature_c]) OVER reading > 1 AS is_revised
        FROM raw_observations WHERE api_timestamp IS NOT NULL
        WINDOW reading AS (PARTITION BY city_name, api_timestamp))
    SELECT city_name, api_timestamp::DATE AS weather_date, count(*) AS row_count,
           count(*) FILTER (wins) AS reading_count,
           count(*) FILTER (wins AND is_revised) AS revised_readings,
           {rounded_mean("temperature_c")} AS raw_avg_c,
           {rounded_mean("if(wins, temperature_c, NULL)")} AS deduplicated_avg_c,
           raw_avg_c - deduplicated_avg_c AS bias_c
    FROM pulls GROUP BY city_name, weather_date HAVING row_count > reading_count"""

STUCK_SENSOR_RUNS = f"""
    SELECT city_name, min(api_timestamp) AS first_at, max(api_timestamp) AS last_at,
           count(*) AS reading_count, temperature_c
    FROM (SELECT *,
              row_number() OVER (PARTITION BY city_name ORDER BY api_timestamp)
              - row_number() OVER (PARTITION BY city_name, temperature_c ORDER BY api_timestamp) run
          FROM {READINGS})
    WHERE temperature_c IS NOT NULL
    GROUP BY city_name, temperature_c, run HAVING count(*) >= 6"""

_NAME_COUNTS = (
    "(SELECT city_name, count(*) AS row_count FROM raw_observations GROUP BY city_name)"
)

CITY_GEO_COVERAGE = f"""
    SELECT coalesce(geo.city_key, lower(city_name)) AS city_key, city_name, lat, lon,
           coalesce(row_count, 0) AS row_count,
           CASE WHEN city_name IS NULL THEN 'never_observed'
                WHEN geo.city_key IS NULL THEN 'no_coordinates' ELSE 'matched' END AS match_state
    FROM {_NAME_COUNTS} FULL JOIN city_geo geo ON geo.city_key = lower(city_name)"""

CITY_NAME_VARIANTS = f"""
    SELECT *, first_value(city_name) OVER (alike ORDER BY row_count DESC, city_name) standard_name,
           count(*) OVER alike AS variant_count
    FROM (SELECT *, trim(strip_accents(lower(city_name)), ' ') AS folded_name FROM {_NAME_COUNTS})
    WINDOW alike AS (PARTITION BY folded_name)"""

CITY_IDENTITY_GROUPS = f"""
    WITH RECURSIVE sightings AS (
        SELECT city_name, {json_member("id", "bigint")} AS place, count(*) AS n
        FROM {_DOCUMENTS} GROUP BY ALL),
    reached AS (
        SELECT city_name, city_name AS other FROM sightings
        UNION
        SELECT reached.city_name, beyond.city_name
        FROM reached JOIN sightings here ON here.city_name = other
        JOIN sightings beyond USING (place)),
    named AS (SELECT city_name, min(other) AS group_name FROM reached GROUP BY city_name)
    SELECT * FROM named JOIN (
        SELECT group_name, count(DISTINCT city_name) AS name_count,
               count(DISTINCT place) AS place_count, sum(n)::BIGINT AS row_count
        FROM named JOIN sightings USING (city_name) GROUP BY group_name) USING (group_name)"""


def _repair_temperature_sql(column: str) -> str:
    celsius = f"if({column} BETWEEN 183.15 AND 333.15, {column} - 273.15, {column})"
    return f"if({celsius} BETWEEN -90 AND 60, {celsius}, NULL)::DECIMAL(10,2)"


_LOW = _repair_temperature_sql("temp_min_c")
_HIGH = _repair_temperature_sql("temp_max_c")
_REPAIR_EXPRESSIONS = {
    "temperature_c": _repair_temperature_sql("temperature_c"),
    "feels_like_c": _repair_temperature_sql("feels_like_c"),
    "temp_min_c": f"if({_LOW} > {_HIGH}, {_HIGH}, {_LOW})",
    "temp_max_c": f"if({_LOW} > {_HIGH}, {_LOW}, {_HIGH})",
    "pressure_hpa": "if(pressure_hpa BETWEEN 850 AND 1100, pressure_hpa, NULL)",
    "humidity_pct": "if(humidity_pct BETWEEN 0 AND 100, humidity_pct, NULL)",
    "wind_speed_ms": "if(wind_speed_ms >= 0, wind_speed_ms, NULL)",
    "clouds_pct": "if(clouds_pct BETWEEN 0 AND 100, clouds_pct, NULL)",
}
_REPLACE_LIST = ", ".join(
    f"{expr} AS {name}" for name, expr in _REPAIR_EXPRESSIONS.items()
)
_CHANGE_COUNT = " + ".join(
    f"({expr} IS DISTINCT FROM {name})::INTEGER"
    for name, expr in _REPAIR_EXPRESSIONS.items()
)

REPAIR_OBSERVATIONS = f"""
    SELECT pull.* EXCLUDE (raw_payload) REPLACE (standard_name AS city_name, {_REPLACE_LIST}),
           pull.city_name AS source_name, {_CHANGE_COUNT} AS repaired_values
    FROM raw_observations pull JOIN ({CITY_NAME_VARIANTS}) USING (city_name)
    WHERE api_timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY standard_name, api_timestamp ORDER BY {LATEST_INGESTION_FIRST})"""

CITY_GEO_BACKFILL = f"""
    WITH votes AS (
        SELECT lower(city_name) AS city_key, {json_member("coord.lat", "decimal(7,4)")} AS lat,
               {json_member("coord.lon", "decimal(7,4)")} AS lon, country_code
        FROM {_DOCUMENTS} WHERE abs(lat) <= 90 AND abs(lon) <= 180),
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY city_key, lat, lon) AS for_position,
               count(country_code) OVER (PARTITION BY city_key, lat, lon, country_code) for_country
        FROM votes ANTI JOIN city_geo USING (city_key))
    SELECT *, 'lookup' AS origin FROM city_geo
    UNION ALL
    (SELECT DISTINCT ON (city_key) city_key, lat, lon, country_code, 'payload' FROM counted
     ORDER BY for_position DESC, lat, lon, for_country DESC, country_code)"""
