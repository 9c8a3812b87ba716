"""DuckDB reference queries for the spatial analyses, using brute-force pairwise distances."""

from skyledger.sql import LATEST_INGESTION_FIRST, rounded_mean

_GEOLOCATED_OBSERVATIONS = """(
    SELECT *, api_timestamp::DATE AS weather_date
    FROM raw_observations JOIN city_geo ON city_key = lower(city_name)
    WHERE api_timestamp IS NOT NULL AND temperature_c IS NOT NULL)"""

_HAVERSINE_DISTANCE_KM = """2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + sin(radians(90 - abs(a.lat))) * sin(radians(90 - abs(b.lat)))
      * pow(sin(radians(180 - abs(180 - abs(a.lon - b.lon))) / 2), 2))))"""


def _neighbour_pairs_sql(radius_km: int) -> str:
    return f"""(
        SELECT a.city_key, b.city_key AS neighbour_key, {_HAVERSINE_DISTANCE_KM} AS distance_km
        FROM city_geo a JOIN city_geo b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
        WHERE a.city_key <> b.city_key AND distance_km <= {radius_km})"""


NEAREST_CITIES = f"""
    SELECT city_key,
           (row_number() OVER (PARTITION BY city_key ORDER BY distance_km, neighbour_key))::INTEGER
               AS rank_no,
           neighbour_key, distance_km
    FROM {_neighbour_pairs_sql(100)} QUALIFY rank_no <= 5"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
    WITH hours AS (
        SELECT city_key, date_trunc('hour', api_timestamp + INTERVAL 30 MINUTE) AS hour_at,
               {rounded_mean("temperature_c")} AS own_c
        FROM {_GEOLOCATED_OBSERVATIONS} GROUP BY ALL)
    SELECT here.*, count(*) AS neighbour_count,
           median(there.own_c::DECIMAL(18,4)) AS neighbour_median_c
    FROM hours here JOIN {_neighbour_pairs_sql(50)} USING (city_key)
    JOIN hours there ON there.city_key = neighbour_key AND there.hour_at = here.hour_at
    GROUP BY ALL HAVING neighbour_count >= 3 AND abs(here.own_c - neighbour_median_c) > 8"""

TEMPERATURE_GRID = f"""
    WITH newest AS (
        SELECT DISTINCT ON (city_key) lat, lon, temperature_c
        FROM {_GEOLOCATED_OBSERVATIONS} ORDER BY api_timestamp DESC, {LATEST_INGESTION_FIRST}),
    parallels AS (SELECT DISTINCT round(lat, 1) + unnest(range(-6, 7)) * 0.1 AS lat FROM newest),
    points AS (
        SELECT lat::DECIMAL(4,1) AS lat, (unnest(range(-1800, 1800)) * 0.1)::DECIMAL(4,1) AS lon
        FROM parallels WHERE abs(lat) <= 90)
    SELECT grid_lat, grid_lon, count(*) AS place_count,
           sum(temperature_c / km / km) / sum(1 / km / km) AS temperature
    FROM (SELECT b.lat AS grid_lat, b.lon AS grid_lon, temperature_c, greatest({_HAVERSINE_DISTANCE_KM}, 1) AS km
          FROM newest a JOIN points b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5)
    WHERE km <= 50 GROUP BY ALL"""

HEAT_REGIONS = f"""
    WITH RECURSIVE hot AS (
        SELECT weather_date, city_key, max(temperature_c) AS peak
        FROM {_GEOLOCATED_OBSERVATIONS} WHERE temperature_c > 35 GROUP BY ALL),
    links AS (SELECT weather_date, neighbour_key AS reached, city_key AS further
              FROM hot JOIN {_neighbour_pairs_sql(30)} USING (city_key)),
    reach AS (
        SELECT weather_date, city_key, city_key AS reached FROM hot
        UNION
        SELECT weather_date, city_key, further FROM reach JOIN links USING (weather_date, reached))
    SELECT reach.weather_date, reach.city_key, min(reached) AS region_key, count(*) AS place_count,
           max(peak) AS peak_temperature_c
    FROM reach JOIN hot ON hot.weather_date = reach.weather_date AND hot.city_key = reached
    GROUP BY ALL"""

NEIGHBOUR_GAP_FILL = f"""
    WITH RECURSIVE days AS (
        SELECT city_key, weather_date, avg(temperature_c) AS value FROM {_GEOLOCATED_OBSERVATIONS} GROUP BY ALL),
    gaps AS (
        SELECT city_key,
               unnest(range(min(weather_date), max(weather_date), INTERVAL 1 DAY))::DATE
                   AS weather_date
        FROM days GROUP BY city_key
        EXCEPT SELECT city_key, weather_date FROM days),
    passes AS (
        SELECT *, 0 AS fill_round, 0 AS pass FROM days
        UNION ALL
        SELECT * FROM (
            SELECT city_key, weather_date, value, fill_round, pass + 1 AS pass FROM passes
            UNION ALL
            SELECT gap.city_key, gap.weather_date, avg(value), pass + 1, pass + 1
            FROM (FROM gaps ANTI JOIN passes USING (city_key, weather_date)) gap
            JOIN {_neighbour_pairs_sql(30)} USING (city_key)
            JOIN passes
              ON passes.city_key = neighbour_key AND passes.weather_date = gap.weather_date
            GROUP BY ALL)
        QUALIFY max(fill_round) OVER () = pass)
    SELECT city_key, weather_date, value AS filled_c, fill_round
    FROM gaps LEFT JOIN (FROM passes WHERE fill_round = pass) USING (city_key, weather_date)"""
