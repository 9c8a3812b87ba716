"""Approximate percentiles with bounded rank error (temperature) or relative error (wind speed)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    nullifzero,
    percentile_approx,
    struct,
    when,
)

from skyledger.functions.times import month_start, weather_date

TEMPERATURE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
WIND_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}

# The relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# Ratio between consecutive wind bucket bounds. Keeps each bucket's estimate within 1% of its values.
BUCKET_GROWTH = 1.02

# Sentinel bucket for zero wind speed. Sorts below the bucket for 0.01, the smallest positive speed.
_CALM_BUCKET = -1000


def temperature_percentiles(raw_df: DataFrame) -> DataFrame:
    """Estimate each city's p05, p50 and p95 temperatures for use as local cold and heat thresholds."""
    estimates = percentile_approx(
        "temperature_c", [*TEMPERATURE_QUANTILES.values()], RANK_ACCURACY
    )
    return (
        raw_df.filter("temperature_c is not null")
        .groupBy("city_name")
        .agg(
            count("*").alias("value_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(TEMPERATURE_QUANTILES)
            ),
        )
    )


def daily_wind_sketches(raw_df: DataFrame) -> DataFrame:
    """Build a logarithmic histogram of wind speeds (`buckets`) per country and date.

    Implements DDSketch (Masson, Rim and Lee, VLDB 2019). The column's full range fits in fewer
    than 1,200 buckets, and merging sketches is lossless.
    """
    bucket = ceil(log(BUCKET_GROWTH, nullifzero("wind_speed_ms"))).cast("int")
    return (
        raw_df.filter("api_timestamp is not null and wind_speed_ms >= 0")
        .withColumn("bucket", coalesce(bucket, lit(_CALM_BUCKET)))
        .groupBy("country_code", weather_date(), "bucket")
        .count()
        .groupBy("country_code", "weather_date")
        .agg(map_from_entries(collect_list(struct("bucket", "count"))).alias("buckets"))
    )


def monthly_wind_percentiles(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate p50, p90 and p99 wind speeds per country and month."""
    group_keys = ["country_code", "month_start"]
    bucket = col("bucket")
    month_window = Window.partitionBy(*group_keys)
    bucket_estimate = 2 * F.pow(BUCKET_GROWTH, bucket) / (BUCKET_GROWTH + 1)
    speed = when(bucket == _CALM_BUCKET, 0.0).otherwise(bucket_estimate)
    percentiles = [
        F.min(when(expr(f"100 * reached >= {percent} * total"), speed)).alias(name)
        for name, percent in WIND_PERCENTILES.items()
    ]
    return (
        sketches_df.withColumn("month_start", month_start("weather_date"))
        .select(*group_keys, explode("buckets").alias("bucket", "size"))
        .groupBy(*group_keys, "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("reached", F.sum("size").over(month_window.orderBy("bucket")))
        .withColumn("total", F.sum("size").over(month_window))
        .groupBy(*group_keys)
        .agg(F.sum("size").alias("value_count"), *percentiles)
    )
