"""Spatial consistency check: detect temperature outliers against neighbours in the same hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, percentile, when

from skyledger.functions.means import rounded_mean
from skyledger.functions.times import round_to_hour
from skyledger.operators.neighbourhoods import Neighbourhoods
from skyledger.sources.scratch import checkpoint
from skyledger.spatial.places import per_place

MIN_NEIGHBOURS = 3
TOLERANCE_C = 8

_MEASUREMENT_COLUMNS = ["lat", "lon", "hour_at", "own_c"]
_GROUP_HOUR_KEY = ["group", "hour_at"]


def _find_outlier_candidates(
    neighbourhoods: Neighbourhoods, hourly_df: DataFrame
) -> DataFrame:
    """Prefilter possible outliers using a histogram of neighbour temperatures in one-degree bins.

    The median can exceed a value by more than the tolerance only if at least half the neighbours do.
    """
    degree_bin = floor("own_c").cast("int")
    bin_counts = (
        neighbourhoods.groups_of(hourly_df)
        .groupBy(*_GROUP_HOUR_KEY, degree_bin.alias("degree"))
        .count()
    )
    offset = col("degree") - col("own_degree")
    return (
        neighbourhoods.cover_of(
            hourly_df.select(
                *_MEASUREMENT_COLUMNS, degree_bin.alias("own_degree")
            ).distinct()
        )
        .join(bin_counts, _GROUP_HOUR_KEY)
        .groupBy(*_MEASUREMENT_COLUMNS)
        .agg(
            (F.sum("count") - 1).alias("neighbour_count"),
            F.sum(when(offset >= TOLERANCE_C, col("count"))).alias("above"),
            F.sum(when(offset <= -TOLERANCE_C, col("count"))).alias("below"),
        )
        .filter(col("neighbour_count") >= MIN_NEIGHBOURS)
        .filter("2 * greatest(above, below) >= neighbour_count")
    )


def find_temperature_outliers(
    observations: DataFrame, city_geo: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Find hourly temperatures far from the exact median of the other places within the radius.

    Measurements with the same site, hour and value are deduplicated and evaluated once. A coarse
    histogram rules out nearly all of them; only the rest need their neighbours' exact values.
    """
    hourly_mean = rounded_mean("temperature_c").alias("own_c")
    hour = round_to_hour("api_timestamp").alias("hour_at")
    hourly_df = checkpoint(
        per_place(
            observations.filter("temperature_c is not null"),
            city_geo,
            [hour],
            hourly_mean,
        )
    )
    neighbourhoods = Neighbourhoods(city_geo, radius_km)

    value = col("own_c").alias("value")
    histograms = (
        neighbourhoods.groups_of(hourly_df).groupBy(*_GROUP_HOUR_KEY, value).count()
    )
    # Each neighbourhood includes the place itself exactly once, so exclude it from the count.
    neighbour_frequency = F.sum("count") - (col("value") == col("own_c")).cast("int")
    median = percentile("value", 0.5, col("others")).cast("decimal(18,4)")
    outliers = (
        neighbourhoods.cover_of(_find_outlier_candidates(neighbourhoods, hourly_df))
        .join(histograms, _GROUP_HOUR_KEY)
        .groupBy(*_MEASUREMENT_COLUMNS, "value")
        .agg(neighbour_frequency.alias("others"))
        .groupBy(*_MEASUREMENT_COLUMNS)
        .agg(
            F.sum("others").alias("neighbour_count"), median.alias("neighbour_median_c")
        )
        .filter(F.abs(col("own_c") - col("neighbour_median_c")) > TOLERANCE_C)
    )
    return hourly_df.join(outliers, _MEASUREMENT_COLUMNS).select(
        "city_key", "hour_at", "own_c", "neighbour_count", "neighbour_median_c"
    )
