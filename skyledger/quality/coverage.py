"""Completeness and timeliness reports: freshness, missed fetches and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from skyledger.functions.times import DAY, SECOND, date_of, to_micros, weather_date
from skyledger.observations import CITY_KEY, filter_dated
from skyledger.operators.medians import exact_medians
from skyledger.plans.ingest import FIRST_ERROR_STATUS
from skyledger.sources.scratch import checkpoint

STALE_AFTER = DAY
LATE_AFTER = DAY


def freshness(raw: DataFrame) -> DataFrame:
    """Return data freshness and ingestion delay metrics for each city."""
    delays_df = raw.withColumn(
        "delay", to_micros("ingestion_timestamp") - to_micros("api_timestamp")
    )
    city_stats_df = checkpoint(
        exact_medians(
            delays_df,
            CITY_KEY,
            "delay",
            row_count=(F.sum, lit(1)),
            last_ingested_at=(F.max, "ingestion_timestamp"),
            last_reading_at=(F.max, "api_timestamp"),
            longest=(F.max, "delay"),
            late_rows=(F.sum, when(col("delay") > LATE_AFTER, 1).otherwise(0)),
        )
    )
    as_of = city_stats_df.agg(F.max(to_micros("last_ingested_at"))).scalar()
    return city_stats_df.select(
        "city_name",
        "row_count",
        "last_ingested_at",
        "last_reading_at",
        coalesce(as_of - to_micros("last_reading_at") > STALE_AFTER, lit(True)).alias(
            "is_stale"
        ),
        (col("median") / SECOND).alias("median_delay_seconds"),
        (col("longest") / SECOND).alias("max_delay_seconds"),
        "late_rows",
    )


def missed_fetches(
    responses: DataFrame, tracked: DataFrame, daily_runs: DataFrame
) -> DataFrame:
    """Return the tracked cities with no successful HTTP status in each run that has responses."""
    runs_df = checkpoint(
        daily_runs.join(responses.select("run_id").distinct(), "run_id").select(
            "run_id", "scheduled_at", date_of("scheduled_at").alias("day")
        )
    )
    first_day, last_day = runs_df.agg(F.min("day"), F.max("day")).first()
    # Clip tracking periods to the run dates and explode by day, making the range join an equi-join.
    start = greatest("tracked_from", lit(first_day).cast("date"))
    end = least("tracked_until", lit(last_day).cast("date"))
    tracked_days = when(
        lit(first_day is not None) & (start <= end), sequence(start, end)
    )
    expected_df = (
        tracked.select("requested_city", explode(tracked_days).alias("day"))
        .join(runs_df, "day")
        .dropDuplicates(["run_id", "requested_city"])
    )
    attempts_df = (
        responses.drop("body")
        .distinct()
        .groupBy("run_id", "requested_city")
        .agg(
            count("*").alias("attempts"),
            max_by("http_status", struct("fetched_at", "response_id")).alias(
                "last_status"
            ),
            bool_or(col("http_status") < FIRST_ERROR_STATUS).alias("succeeded"),
        )
    )
    return (
        expected_df.join(attempts_df, ["run_id", "requested_city"], "left")
        .filter("succeeded is not true")
        .select("run_id", "requested_city", "scheduled_at", "attempts", "last_status")
        .fillna({"attempts": 0})
    )


def reading_gaps(raw: DataFrame) -> DataFrame:
    """Find gaps of one or more full calendar days between a city's consecutive readings."""
    # Each window partition has at most one row per calendar day, regardless of polling frequency.
    city_window = Window.partitionBy(*CITY_KEY).orderBy("weather_date")
    days_since_previous = datediff(
        "weather_date", lag("weather_date").over(city_window)
    )
    return (
        filter_dated(raw)
        .groupBy(*CITY_KEY, weather_date())
        .agg(
            F.min("api_timestamp").alias("gap_end"),
            F.max("api_timestamp").alias("last_at"),
        )
        .select(
            "city_name",
            lag("last_at").over(city_window).alias("gap_start"),
            "gap_end",
            (days_since_previous - 1).alias("missing_days"),
        )
        .filter("missing_days > 0")
    )
