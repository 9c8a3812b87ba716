"""DuckDB SQL equivalents of the incremental tables, computed as full rebuilds."""

from skyledger.marts.current import LATEST_COLUMNS
from skyledger.marts.sql import DAILY_METRICS, anomaly_ids
from skyledger.plans.sql import WITH_GROWN_SOURCE, control_totals
from skyledger.sql import (
    CITY_SERIES_WINDOW,
    LATEST_OBSERVATION_FIRST,
    deduplicated_observations_sql,
)

_FLAGGED_OBSERVATIONS = """(
    SELECT *, ingestion_timestamp::DATE = max(ingestion_timestamp::DATE) OVER () AS is_new
    FROM raw_observations)"""

INCREMENTAL_OBSERVATION_MERGE = f"""
    SELECT winners.*, merge_action
    FROM {deduplicated_observations_sql()} winners
    JOIN (SELECT id, CASE WHEN bool_and(is_new) OVER reading THEN 'inserted'
                          WHEN bool_or(is_new) OVER reading THEN 'updated'
                          ELSE 'kept' END AS merge_action
          FROM {_FLAGGED_OBSERVATIONS} WINDOW reading AS (PARTITION BY city_name, api_timestamp)) USING (id)"""

INCREMENTAL_DAILY_SUMMARY = f"""
    SELECT {DAILY_METRICS}, bool_or(is_new) AS refreshed FROM {_FLAGGED_OBSERVATIONS} GROUP BY ALL"""

INCREMENTAL_LATEST_UPSERT = f"""
    SELECT DISTINCT ON (city_name) {", ".join(LATEST_COLUMNS)},
           CASE WHEN bool_and(is_new) OVER (PARTITION BY city_name) THEN 'inserted'
                WHEN is_new THEN 'updated' ELSE 'kept' END AS merge_action
    FROM {_FLAGGED_OBSERVATIONS} ORDER BY {LATEST_OBSERVATION_FIRST}"""

INCREMENTAL_TEMPERATURE_TREND = f"""
    SELECT id, city_name, api_timestamp, temperature_c,
           avg(temperature_c) OVER last_seven AS temp_7d_avg,
           (temperature_c - lag(temperature_c) OVER ({CITY_SERIES_WINDOW}))::DECIMAL(18,2) AS temp_change,
           bool_or(is_new) OVER last_seven AS refreshed
    FROM {_FLAGGED_OBSERVATIONS} WINDOW last_seven AS ({CITY_SERIES_WINDOW} ROWS 6 PRECEDING)"""

INCREMENTAL_ANOMALY_CHANGES = f"""
    SELECT id, city_name, api_timestamp, temperature_c,
           if(is_new, 'new', if(is_anomaly, 'flagged', 'cleared')) AS change_kind
    FROM (SELECT *, id IN ({anomaly_ids("raw_observations")}) AS is_anomaly,
                 id IN ({anomaly_ids(f"(FROM {_FLAGGED_OBSERVATIONS} WHERE NOT is_new)")}) AS was_anomaly
          FROM {_FLAGGED_OBSERVATIONS})
    WHERE is_anomaly <> was_anomaly"""

_INCREMENTAL_MARTS = (
    "anomaly_detection_temp_cities",
    "daily_temperature_variation",
    "temperature_trend",
    "weather_daily_summary",
    "weather_latest_by_city",
)

INCREMENTAL_DAILY_RUN = f"{WITH_GROWN_SOURCE} {control_totals(_INCREMENTAL_MARTS)}"
