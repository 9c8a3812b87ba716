"""Heat map of the latest temperatures on a regular grid, using inverse distance weighting (IDW)."""

from math import degrees, sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, max_by, struct

from skyledger.functions import sphere
from skyledger.observations import ARRIVAL_ORDER
from skyledger.operators.parallelism import repartition_to_task_count
from skyledger.spatial.places import per_place

# Distances are clamped to this minimum when computing weights.
MIN_DISTANCE_KM = 1.0


def temperature_grid(
    observations: DataFrame, city_geo: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Interpolate the temperature at each 0.1-degree grid point with a place within the radius.

    Each site is exploded into the grid points within its radius, so the cost scales only with the
    number of sites and no spatial join is needed.
    """
    latest_temperature = max_by(
        "temperature_c", struct("api_timestamp", *ARRIVAL_ORDER)
    ).alias("value")
    places = per_place(
        observations.filter("temperature_c is not null"),
        city_geo,
        [],
        latest_temperature,
    )
    sites = places.groupBy("lat", "lon").agg(
        count("*").alias("places"), F.sum("value").cast("double").alias("total")
    )

    # Grid indices are in tenths of a degree. A search circle containing a pole spans all columns.
    angular_radius = radius_km / sphere.EARTH_RADIUS_KM
    half_height = f"{10 * degrees(angular_radius)}D"
    half_width = (
        f"10 * degrees(asin(least(1D, {sin(angular_radius)}D / cos(radians(lat)))))"
    )
    row_bounds = f"greatest(-900, floor(10 * lat - {half_height})), least(900, ceil(10 * lat + {half_height}))"
    column_indices = (
        f"if(10 * abs(lat) + {half_height} >= 900, sequence(-1800L, 1799L), "
        f"sequence(floor(10 * lon - {half_width}), ceil(10 * lon + {half_width})))"
    )
    weight = F.pow(greatest("distance", lit(MIN_DISTANCE_KM)), -2)
    return (
        repartition_to_task_count(sites, "lat", "lon")
        .withColumn("row", expr(f"explode(sequence({row_bounds}))"))
        .withColumn("column", expr(f"explode({column_indices})"))
        .withColumn("column", expr("pmod(column + 1800, 3600) - 1800"))
        .withColumn("grid_lat", expr("cast(int(row) * 0.1 as decimal(4,1))"))
        .withColumn("grid_lon", expr("cast(int(column) * 0.1 as decimal(4,1))"))
        .withColumn(
            "distance", sphere.distance_km("lat", "lon", "grid_lat", "grid_lon")
        )
        .filter(col("distance") <= radius_km)
        .groupBy("grid_lat", "grid_lon")
        .agg(
            F.sum("places").alias("place_count"),
            (F.sum(weight * col("total")) / F.sum(weight * col("places"))).alias(
                "temperature"
            ),
        )
    )
