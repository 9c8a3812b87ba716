"""DuckDB SQL equivalents of the marts and reports."""

from skyledger.marts.current import LATEST_COLUMNS, RISK_EVIDENCE_COLUMNS
from skyledger.sql import (
    CITY_SERIES_WINDOW,
    IS_RAIN,
    LATEST_OBSERVATION_FIRST,
    OBSERVATION_SELECT_LIST,
    READINGS,
    RISK_LEVEL,
    RISK_TYPE,
    month_of,
    rounded_mean,
)

_COMFORT_INDEX = """
    round(temperature_c - 0.0055 * (100::BIGINT - humidity_pct) * (temperature_c - 14.5), 2)"""

DAILY_METRICS = f"""
    city_name, api_timestamp::DATE AS weather_date,
    {rounded_mean("temperature_c")} AS avg_temperature_c,
    min(temp_min_c)::DECIMAL(18,2) AS min_temperature_c,
    max(temp_max_c)::DECIMAL(18,2) AS max_temperature_c,
    {rounded_mean("humidity_pct")} AS avg_humidity_pct,
    {rounded_mean("pressure_hpa")} AS avg_pressure_hpa,
    {rounded_mean("wind_speed_ms")} AS avg_wind_speed_ms"""


def anomaly_ids(source: str) -> str:
    """Build SQL for the anomaly ids in `source`, using squared deviations in integer hundredths."""
    return f"""
        WITH hundredths AS (SELECT *, (temperature_c * 100)::HUGEINT AS x FROM {source}),
        cities AS (
            SELECT city_name, count(x)::HUGEINT AS n, sum(x) AS total, sum(x * x) AS squares,
                   ({rounded_mean("temperature_c")} * 100)::HUGEINT AS centre
            FROM hundredths GROUP BY city_name)
        SELECT id FROM hundredths JOIN cities USING (city_name)
        WHERE (x - centre) * (x - centre) * n * (n - 1) > 4 * (n * squares - total * total)"""


def _ranking_sql(measure: str, alias: str) -> str:
    return f"""
        SELECT city_name, {rounded_mean(measure)} AS {alias},
               row_number() OVER (ORDER BY {alias} DESC NULLS FIRST, city_name) AS rank_no
        FROM raw_observations GROUP BY city_name"""


STG_WEATHER = f"SELECT {OBSERVATION_SELECT_LIST}, {IS_RAIN}::INTEGER AS rain_flag FROM raw_observations"

WEATHER_LATEST_BY_CITY = f"""
    SELECT DISTINCT ON (city_name) {", ".join(LATEST_COLUMNS)}
    FROM raw_observations ORDER BY {LATEST_OBSERVATION_FIRST}"""

CITIES_AT_RISK = f"""
    SELECT city_name, lat, lon, {", ".join(RISK_EVIDENCE_COLUMNS)},
           {RISK_TYPE} AS risk_type, {RISK_LEVEL} AS risk_level
    FROM ({WEATHER_LATEST_BY_CITY}) LEFT JOIN city_geo ON city_key = lower(city_name)
    WHERE risk_level > 1"""

ANOMALY_DETECTION_TEMP_CITIES = f"""
    SELECT * FROM ({STG_WEATHER}) WHERE id IN ({anomaly_ids("raw_observations")})"""

CLIMATE_COMFORT_INDEX = f"""
    SELECT id, city_name, api_timestamp, temperature_c, humidity_pct,
           {_COMFORT_INDEX}::DECIMAL(18,2) AS comfort_index
    FROM raw_observations"""

DAILY_TEMPERATURE_VARIATION = f"""
    SELECT id, city_name, api_timestamp, temperature_c,
           (temperature_c - lag(temperature_c) OVER ({CITY_SERIES_WINDOW}))::DECIMAL(18,2) AS temp_change
    FROM raw_observations"""

DAYS_EXTREME_HEAT = f"{STG_WEATHER} WHERE temperature_c > 35"

TEMPERATURE_TREND = f"""
    SELECT id, city_name, api_timestamp, temperature_c,
           avg(temperature_c) OVER ({CITY_SERIES_WINDOW} ROWS 6 PRECEDING) AS temp_7d_avg
    FROM raw_observations"""

WEATHER_DAILY_SUMMARY = f"SELECT {DAILY_METRICS} FROM raw_observations GROUP BY ALL"

EXTREME_DAYS = """
    SELECT city_name, api_timestamp::DATE AS weather_date,
           max(temp_max_c) AS max_temp, min(temp_min_c) AS min_temp
    FROM raw_observations GROUP BY ALL"""

WEATHER_TYPE_DAY = f"""
    SELECT city_name, api_timestamp::DATE AS weather_date,
           CASE WHEN {rounded_mean("clouds_pct")} > 80 THEN 'Cloudy'
                WHEN {rounded_mean(f"{IS_RAIN}::INTEGER")} = 1 THEN 'Rainy'
                WHEN {rounded_mean("temperature_c")} > 30 THEN 'Hot'
                ELSE 'Normal' END AS weather_type
    FROM raw_observations GROUP BY 1, 2"""

RANKING_HOT_CITIES = _ranking_sql("temp_max_c", "avg_temp_max")

WINDIEST_CITIES = _ranking_sql("wind_speed_ms", "avg_wind")

HOTTEST_CITIES_PER_DAY = f"""
    SELECT weather_date,
           row_number() OVER (PARTITION BY weather_date ORDER BY max_temp DESC, city_name) rank_no,
           city_name, max_temp
    FROM ({EXTREME_DAYS})
    WHERE weather_date IS NOT NULL AND max_temp IS NOT NULL
    QUALIFY rank_no <= 10"""

MONTHLY_CLIMATE_ROLLUP = f"""
    SELECT CASE grouping(country_code, city_name)
               WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
           month_start, country_code, city_name,
           count(*) AS reading_count,
           count(*) FILTER (temperature_c > 35) AS heat_readings,
           count(*) FILTER ({IS_RAIN}) AS rain_readings,
           {rounded_mean("temperature_c")} AS avg_temperature_c,
           min(temp_min_c)::DECIMAL(18,2) AS min_temperature_c,
           max(temp_max_c)::DECIMAL(18,2) AS max_temperature_c
    FROM (SELECT *, {month_of("api_timestamp")} AS month_start FROM {READINGS})
    GROUP BY month_start, ROLLUP (country_code, city_name)"""

DAY_NIGHT_COMFORT = f"""
    SELECT city_name, {month_of("api_timestamp")} AS month_start,
           CASE WHEN sunrise_ts IS NULL OR sunset_ts IS NULL THEN 'unknown'
                WHEN sunrise_ts <= api_timestamp AND api_timestamp < sunset_ts THEN 'day'
                ELSE 'night' END AS day_part,
           count(*) AS reading_count,
           {rounded_mean("comfort")} AS avg_comfort,
           max(comfort)::DECIMAL(18,2) AS max_comfort
    FROM (SELECT *, {_COMFORT_INDEX} AS comfort FROM {READINGS})
    WHERE comfort IS NOT NULL GROUP BY ALL"""
