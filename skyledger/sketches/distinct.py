"""Approximate distinct city and reading counts for any date range from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from skyledger.functions.times import date_of
from skyledger.observations import CITY_KEY, READING_KEY

# 2 ** 14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14

_SKETCH_KEYS = {"cities": CITY_KEY, "readings": READING_KEY}


def daily_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute the exact row count and HLL sketches of cities and readings per ingestion date."""
    # Hash the keys first because hll_sketch_agg ignores nulls and empty strings.
    sketch_aggs = [
        hll_sketch_agg(xxhash64(*key), REGISTER_BITS).alias(name)
        for name, key in _SKETCH_KEYS.items()
    ]
    grouped_by_date = raw_df.groupBy(
        date_of("ingestion_timestamp").alias("ingestion_date")
    )
    return grouped_by_date.agg(count("*").alias("row_count"), *sketch_aggs)


def distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Roll up row counts and distinct count estimates by month ("2024-07") and overall ("all")."""
    month = expr(
        "format_string('%04d-%02d', year(ingestion_date), month(ingestion_date))"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_KEYS
    ]
    return (
        sketches_df.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
