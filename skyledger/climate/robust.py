"""Temperature baselines that are robust to sensor faults.

Both baselines are computed from histograms. Temperatures have a resolution of 0.01 degrees, so a
city has only a few thousand distinct values regardless of its reading count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, percentile
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.times import date_of
from skyledger.marts.series import SERIES_COLUMNS
from skyledger.observations import CITY_KEY, deduplicate_readings
from skyledger.operators.lookups import join_lookup

MIN_SEASON_READINGS = 10
SEASONAL_MAD_THRESHOLD = 3
CLIPPING_SIGMAS = 3

_BASELINE_SCHEMA = pa.schema(
    {
        "city_name": pa.string(),
        "kept_count": pa.int64(),
        "removed_count": pa.int64(),
        "round_count": pa.int32(),
        "mean_c": pa.float64(),
        "stddev_c": pa.float64(),
    }
)


def seasonal_anomalies(observations: DataFrame) -> DataFrame:
    """Detect outlier readings per city and month using the median absolute deviation (MAD)."""
    readings = (
        deduplicate_readings(observations, "id", "temperature_c")
        .where("temperature_c is not null")
        .withColumn("month", month(date_of("api_timestamp")))
    )
    month_window = Window.partitionBy(*CITY_KEY, "month")
    bin_key = [*CITY_KEY, "month", "temperature_c"]
    deviation = F.abs(col("temperature_c") - col("median_c"))

    def weighted_median(value: Column) -> Column:
        return (
            percentile(value, 0.5, col("count"))
            .over(month_window)
            .cast("decimal(18,4)")
        )

    outlier_bins = (
        readings.groupBy(*bin_key)
        .count()
        .withColumn("size", F.sum("count").over(month_window))
        .withColumn("median_c", weighted_median(col("temperature_c")))
        .withColumn("mad_c", weighted_median(deviation))
        .where(col("size") >= MIN_SEASON_READINGS)
        .where(deviation > SEASONAL_MAD_THRESHOLD * col("mad_c"))
        .select(*bin_key, "median_c", "mad_c")
    )
    anomalies = join_lookup(readings, outlier_bins, bin_key, split_by=["api_timestamp"])
    return anomalies.select(*SERIES_COLUMNS, "median_c", "mad_c")


def clipped_baseline(observations: DataFrame) -> DataFrame:
    """Compute each city's mean and standard deviation, sigma clipping until no outliers remain."""

    # Nested so that it is serialized with the task and executors need not import this package.
    def sigma_clip(histogram: pa.Table) -> pa.Table:
        # Python integers cannot overflow, so comparisons at the threshold are exact.
        values, counts = (
            np.array(histogram[name], object) for name in ("hundredths", "count")
        )
        initial_count, iterations = counts.sum(), 0
        while True:
            n, total = counts.sum(), counts @ values
            scaled_variance = n * (counts @ values**2) - total**2
            is_inlier = (n * values - total) ** 2 * (
                n - 1
            ) <= CLIPPING_SIGMAS**2 * n * scaled_variance
            if is_inlier.all():
                break
            values = values[is_inlier]
            counts = counts[is_inlier]
            iterations = iterations + 1
        stddev = (scaled_variance / (n * (n - 1))) ** 0.5 / 100 if n > 1 else None
        row = (
            histogram["city_name"][0].as_py(),
            n,
            initial_count - n,
            iterations,
            total / n / 100,
            stddev,
        )
        return pa.table([[value] for value in row], schema=_BASELINE_SCHEMA)

    return (
        deduplicate_readings(
            observations,
            (col("temperature_c") * 100).cast("bigint").alias("hundredths"),
        )
        .where("hundredths is not null")
        .groupBy(*CITY_KEY, "hundredths")
        .count()
        .groupBy(*CITY_KEY)
        .applyInArrow(sigma_clip, from_arrow_schema(_BASELINE_SCHEMA))
    )
