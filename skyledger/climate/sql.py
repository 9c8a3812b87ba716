"""DuckDB SQL equivalents of the climate queries."""

from skyledger.sql import (
    LATEST_OBSERVATION_FIRST,
    READINGS,
    RISK_LEVEL,
    RISK_TYPE,
    rounded_mean,
)

_BY_TIME = "PARTITION BY city_name ORDER BY api_timestamp"
_BY_DATE = "PARTITION BY city_name ORDER BY weather_date"
_TEMPERATURES = f"(FROM {READINGS} WHERE temperature_c IS NOT NULL)"

CALENDAR_TEMPERATURE_TREND = f"""
    SELECT *,
           if(lag(weather_date) OVER ({_BY_DATE}) = weather_date - 1,
              avg_temperature_c - lag(avg_temperature_c) OVER ({_BY_DATE}), NULL) AS day_change,
           avg(avg_temperature_c) OVER week AS week_avg, count(*) OVER week AS day_count
    FROM (SELECT city_name, weather_date, {rounded_mean("temperature_c")} AS avg_temperature_c
          FROM {_TEMPERATURES} GROUP BY ALL)
    WINDOW week AS ({_BY_DATE} RANGE INTERVAL 6 DAY PRECEDING)"""

HEAT_WAVES = f"""
    SELECT city_name, min(weather_date) AS start_date, max(weather_date) AS end_date,
           count(DISTINCT weather_date) AS day_count, max(temperature_c) AS peak_temperature_c,
           first(api_timestamp ORDER BY temperature_c DESC, api_timestamp) AS peak_at
    FROM (SELECT *, weather_date - (dense_rank() OVER ({_BY_DATE}))::INTEGER AS spell
          FROM {READINGS} WHERE temperature_c > 35)
    GROUP BY city_name, spell HAVING day_count >= 3"""

RECORD_HIGHS = f"""
    WITH records AS (
        SELECT city_name, weather_date, max(temp_max_c) AS max_temp
        FROM {READINGS} WHERE temp_max_c IS NOT NULL GROUP BY city_name, weather_date
        QUALIFY coalesce(max_temp > max(max_temp) OVER (
            {_BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    SELECT *, lag(max_temp) OVER ({_BY_DATE}) AS previous_record,
           lag(weather_date) OVER ({_BY_DATE}) AS previous_date
    FROM records QUALIFY previous_record IS NOT NULL"""

HOURLY_RESAMPLE = f"""
    WITH series AS {_TEMPERATURES},
    hours AS (
        SELECT DISTINCT city_name,
               date_trunc('hour', api_timestamp) + to_hours(unnest(range(7))) AS hour_at
        FROM series)
    SELECT hours.city_name, hour_at,
           if(a.api_timestamp = hour_at, a.temperature_c::DOUBLE,
              a.temperature_c + (b.temperature_c - a.temperature_c)
                  * (epoch(hour_at - a.api_timestamp) / epoch(b.api_timestamp - a.api_timestamp))
           ) AS temperature,
           a.api_timestamp <> hour_at AS interpolated
    FROM hours
    ASOF JOIN series a ON a.city_name = hours.city_name AND a.api_timestamp <= hour_at
    ASOF JOIN series b ON b.city_name = hours.city_name AND b.api_timestamp >= hour_at
    WHERE b.api_timestamp <= a.api_timestamp + INTERVAL 6 HOUR"""

SMOOTHED_TEMPERATURE = f"""
    WITH series AS (
        SELECT city_name, api_timestamp, temperature_c, epoch_us(api_timestamp) AS t,
               1 - coalesce(pow(0.5, (t - lag(t) OVER ({_BY_TIME})) / 86400e6), 0) AS share
        FROM {_TEMPERATURES})
    SELECT now.city_name, now.api_timestamp, now.temperature_c,
           sum(past.share * past.temperature_c * pow(0.5, (now.t - past.t) / 86400e6)) smoothed_c
    FROM series now JOIN series past ON past.city_name = now.city_name AND past.t <= now.t
    GROUP BY ALL"""

PRESSURE_DROPS = f"""
    SELECT city_name, api_timestamp, pressure_hpa,
           max(pressure) OVER (
               {_BY_TIME} RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW
               EXCLUDE CURRENT ROW) - pressure AS drop_hpa,
           max(wind_speed_ms) OVER (
               {_BY_TIME} RANGE BETWEEN CURRENT ROW AND INTERVAL 24 HOUR FOLLOWING
               EXCLUDE CURRENT ROW) AS next_max_wind,
           coalesce(next_max_wind >= 12, false) AS high_wind_followed
    FROM (SELECT *, if(pressure_hpa BETWEEN 850 AND 1100, pressure_hpa, NULL) AS pressure
          FROM {READINGS})
    QUALIFY drop_hpa >= 10"""

RISK_HISTORY = f"""
    WITH states AS (
        SELECT *, row_number() OVER ({_BY_TIME})
                  - row_number() OVER (PARTITION BY city_name, risk_type ORDER BY api_timestamp) run
        FROM (SELECT *, {RISK_TYPE} AS risk_type, {RISK_LEVEL} AS risk_level FROM {READINGS}))
    SELECT city_name, min(api_timestamp) AS valid_from,
           lead(valid_from) OVER (PARTITION BY city_name ORDER BY valid_from) AS valid_to,
           risk_type, risk_level, count(*) AS reading_count
    FROM states GROUP BY city_name, risk_type, risk_level, run"""

RISK_AS_OF_RUNS = f"""
    SELECT run_id, city_name, scheduled_at, id, api_timestamp,
           {RISK_TYPE} AS risk_type, {RISK_LEVEL} AS risk_level
    FROM (SELECT DISTINCT ON (run_id, city_name)
                 run_id, city_name, scheduled_at, id, api_timestamp, temperature_c, wind_speed_ms
          FROM daily_runs JOIN raw_observations ON ingestion_timestamp < scheduled_at
          ORDER BY {LATEST_OBSERVATION_FIRST})
    WHERE risk_level > 1"""

SEASONAL_ANOMALIES = f"""
    WITH centred AS (
        SELECT *, count(*) OVER season AS size,
               median(temperature_c::DECIMAL(18,4)) OVER season AS median_c
        FROM {_TEMPERATURES} WINDOW season AS (PARTITION BY city_name, month(api_timestamp)))
    SELECT id, city_name, api_timestamp, temperature_c, median_c,
           median(abs(temperature_c - median_c))
               OVER (PARTITION BY city_name, month(api_timestamp)) AS mad_c
    FROM centred WHERE size >= 10 QUALIFY abs(temperature_c - median_c) > 3 * mad_c"""

CLIPPED_TEMPERATURE_BASELINE = f"""
    WITH RECURSIVE passes AS (
        SELECT city_name, (temperature_c * 100)::HUGEINT AS x, 0 AS pass FROM {_TEMPERATURES}
        UNION ALL
        SELECT city_name, x, pass + 1
        FROM (SELECT *, (n * x - total) * (n * x - total) * (n - 1)
                            > 9 * n * (n * squares - total * total) AS is_outlier
              FROM (SELECT *, count(*) OVER city AS n, sum(x) OVER city AS total,
                           sum(x * x) OVER city AS squares
                    FROM passes WINDOW city AS (PARTITION BY city_name)))
        QUALIFY bool_or(is_outlier) OVER (PARTITION BY city_name) AND NOT is_outlier)
    SELECT city_name, count(*) AS kept_count,
           max(count(*)) OVER (PARTITION BY city_name) - count(*) AS removed_count,
           pass AS round_count, avg(x) / 100 AS mean_c, stddev_samp(x) / 100 AS stddev_c
    FROM passes GROUP BY city_name, pass QUALIFY pass = max(pass) OVER (PARTITION BY city_name)"""
