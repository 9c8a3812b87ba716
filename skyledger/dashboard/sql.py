"""DuckDB SQL equivalents of the dashboard datasets."""

from skyledger.marts.sql import (
    CITIES_AT_RISK,
    WEATHER_DAILY_SUMMARY,
    WEATHER_LATEST_BY_CITY,
)

_IS_DEFAULT_CITY = "city_name = (SELECT min(city_name) FROM raw_observations)"


def _half_even_mean(column: str) -> str:
    """Build SQL for the mean of `column`, rounded half-even to two decimal places.

    Ties (x.5) are exact in a double, so the mean scaled by 100 can be rounded directly.
    """
    hundredths = f"round_even((sum({column}) * 100)::DOUBLE / count({column}), 0)"
    return f"({hundredths}::BIGINT * 0.01)::DECIMAL(18,2)"


LATEST_VIEW = f"""
    SELECT * REPLACE (
        temperature_c::DECIMAL(18,2) AS temperature_c, feels_like_c::DECIMAL(18,2) AS feels_like_c,
        humidity_pct::DECIMAL(18,2) AS humidity_pct, pressure_hpa::DECIMAL(18,2) AS pressure_hpa,
        wind_speed_ms::DECIMAL(18,2) AS wind_speed_ms)
    FROM ({WEATHER_LATEST_BY_CITY}) ORDER BY city_name"""

DAILY_VIEW = f"{WEATHER_DAILY_SUMMARY} ORDER BY weather_date NULLS LAST, city_name"

CITY_LIST = """
    SELECT city_name, row_number() OVER (ORDER BY city_name) AS list_no
    FROM raw_observations GROUP BY city_name"""

CITY_KPIS = f"""
    SELECT city_name, api_timestamp, temperature_c, feels_like_c, humidity_pct, wind_speed_ms
    FROM ({LATEST_VIEW}) WHERE {_IS_DEFAULT_CITY}"""

CITY_DAILY_SERIES = f"SELECT * FROM ({DAILY_VIEW}) WHERE {_IS_DEFAULT_CITY}"

DAILY_TEMP_LONG = f"""
    SELECT city_name, weather_date, unnest(['Minimum', 'Average', 'Maximum']) AS metric,
           unnest([min_temperature_c, avg_temperature_c, max_temperature_c]) AS temperature_c
    FROM ({WEATHER_DAILY_SUMMARY})"""

CITY_RANKING = f"""
    SELECT *,
        row_number() OVER (ORDER BY avg_temperature_c DESC NULLS LAST, city_name) temperature_rank,
        row_number() OVER (ORDER BY avg_wind_speed_ms DESC NULLS LAST, city_name) wind_rank
    FROM (SELECT city_name, {_half_even_mean("avg_temperature_c")} AS avg_temperature_c,
                 {_half_even_mean("avg_wind_speed_ms")} AS avg_wind_speed_ms
          FROM ({WEATHER_DAILY_SUMMARY}) GROUP BY city_name)"""

CURRENT_COMPARISON = f"""
    SELECT * EXCLUDE (country_code, api_timestamp, clouds_pct) FROM ({LATEST_VIEW})"""

RISK_MAP = f"""
    SELECT city_name, lat, lon, temperature_c::DECIMAL(18,2) AS temperature_c,
           wind_speed_ms::DECIMAL(18,2) AS wind_speed_ms, risk_type, risk_level,
           if(risk_level = 3, 220, 255) AS color_r, if(risk_level = 3, 60, 160) AS color_g,
           60 AS color_b, if(risk_level = 3, 50000, 35000) AS radius
    FROM ({CITIES_AT_RISK}) WHERE lat IS NOT NULL"""

DASHBOARD_REFRESH = f"""
    SELECT city_name, list_no, temperature_c, api_timestamp, day_count, 3 * day_count AS bar_count,
           temperature_rank, wind_rank, city_name IN (SELECT city_name FROM ({RISK_MAP})) AS on_map
    FROM ({CITY_LIST})
    JOIN ({LATEST_VIEW}) USING (city_name)
    JOIN ({CITY_RANKING}) USING (city_name)
    JOIN (SELECT city_name, count(*) day_count FROM ({DAILY_VIEW}) GROUP BY 1) USING (city_name)"""
