"""DuckDB reference queries that compute each streaming job's final output from the full table."""

from skyledger.marts.sql import CITIES_AT_RISK, DAILY_METRICS
from skyledger.plans.sql import PARSED_RESPONSES, TRANSFORM_OBSERVATIONS
from skyledger.sql import IS_RAIN, RISK_LEVEL, RISK_TYPE, rounded_mean

_ARRIVAL_WINDOW = "PARTITION BY city_name ORDER BY ingestion_timestamp, id"
_PRIOR_ARRIVALS_WINDOW = (
    f"{_ARRIVAL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

STREAM_INGEST_RESPONSES = f"""
    WITH parsed AS {PARSED_RESPONSES}
    SELECT response_id, 'accepted' AS outcome, ingestion_timestamp, city_name, api_timestamp,
           temperature_c, wind_speed_ms, weather_main
    FROM parsed WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT response_id, reason AS outcome, ingestion_timestamp
    FROM parsed WHERE reason IS NOT NULL"""

STREAM_DEDUPLICATE = TRANSFORM_OBSERVATIONS

STREAM_CITIES_AT_RISK = CITIES_AT_RISK

STREAM_DAILY_SUMMARY = f"""
    SELECT {DAILY_METRICS}, count(*) AS row_count FROM raw_observations GROUP BY ALL"""

STREAM_ROLLING_CONDITIONS = f"""
    SELECT city_name, window_start, window_start + INTERVAL 24 HOUR AS window_end,
           count(*) AS row_count, {rounded_mean("temperature_c")} AS avg_temperature_c,
           max(temperature_c) AS peak_temperature_c, max(wind_speed_ms) AS peak_wind_ms
    FROM (SELECT *, api_timestamp::DATE
                    + to_hours(6 * (hour(api_timestamp) // 6 - unnest(range(4)))) AS window_start
          FROM raw_observations WHERE api_timestamp IS NOT NULL)
    GROUP BY ALL"""

STREAM_RAIN_EPISODES = f"""
    WITH rainy AS (
        SELECT *, api_timestamp > lag(api_timestamp) OVER city + INTERVAL 7 HOUR AS follows_pause
        FROM raw_observations WHERE api_timestamp IS NOT NULL AND {IS_RAIN}
        WINDOW city AS (PARTITION BY city_name ORDER BY api_timestamp)),
    numbered AS (
        SELECT *, count(*) FILTER (follows_pause) OVER city AS episode
        FROM rainy WINDOW city AS (PARTITION BY city_name ORDER BY api_timestamp))
    SELECT city_name, min(api_timestamp) AS first_at, max(api_timestamp) AS last_at,
           count(*) AS row_count, max(wind_speed_ms) AS peak_wind_ms,
           bool_or(lower(weather_main) = 'thunderstorm') AS had_thunder
    FROM numbered GROUP BY city_name, episode"""

STREAM_RISK_ALERTS = f"""
    WITH fresh AS (
        SELECT *, {RISK_TYPE} AS risk_type, {RISK_LEVEL} AS risk_level
        FROM raw_observations WHERE api_timestamp IS NOT NULL
        QUALIFY coalesce(api_timestamp > max(api_timestamp) OVER ({_PRIOR_ARRIVALS_WINDOW}), true))
    SELECT id, city_name, api_timestamp, temperature_c, wind_speed_ms,
           lag(risk_type, 1, 'Normal') OVER ({_ARRIVAL_WINDOW}) AS previous_type, risk_type, risk_level
    FROM fresh QUALIFY risk_type <> previous_type"""

STREAM_RUNNING_ANOMALIES = f"""
    WITH priors AS (
        SELECT *, count(*) OVER earlier AS n, sum(x) OVER earlier AS total,
               sum(x * x) OVER earlier AS squares, avg(temperature_c) OVER earlier AS prior_mean,
               stddev_samp(temperature_c) OVER earlier AS prior_stddev
        FROM (SELECT *, (temperature_c * 100)::HUGEINT AS x FROM raw_observations)
        WHERE x IS NOT NULL WINDOW earlier AS ({_PRIOR_ARRIVALS_WINDOW}))
    SELECT id, city_name, api_timestamp, temperature_c, n AS prior_count, prior_mean, prior_stddev
    FROM priors
    WHERE n >= 30
      AND (n * x - total) * (n * x - total) * (n - 1) > 4 * n * (n * squares - total * total)"""

STREAM_CLOSED_DAYS = f"""
    WITH arrived AS (
        SELECT *, coalesce(max(weather_date) OVER ({_PRIOR_ARRIVALS_WINDOW}) >= weather_date + 2, false)
                      AS is_late
        FROM (SELECT *, api_timestamp::DATE AS weather_date FROM raw_observations)
        QUALIFY max(weather_date) OVER (PARTITION BY city_name) >= weather_date + 2)
    SELECT city_name, weather_date, count(*) FILTER (NOT is_late) AS row_count,
           count(*) FILTER (is_late) AS late_rows,
           max(temp_max_c) FILTER (NOT is_late) AS max_temp,
           min(temp_min_c) FILTER (NOT is_late) AS min_temp
    FROM arrived GROUP BY ALL"""
