"""Risk state history per city. The cities-at-risk mart only holds the current state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.functions.times import date_of
from skyledger.functions.weather import RISK_LEVELS, is_at_risk, risk_level, risk_type
from skyledger.observations import (
    ARRIVAL_ORDER,
    CITY_KEY,
    READING_KEY,
    reading_slices,
    deduplicate_readings,
    time_order,
)
from skyledger.operators.lookups import join_lookup
from skyledger.operators.runs import find_runs


def risk_periods(observations: DataFrame) -> DataFrame:
    """Return each city's risk states as contiguous, non-overlapping validity intervals."""
    readings = deduplicate_readings(observations, risk_level())
    periods = find_runs(
        readings, reading_slices(observations), "api_timestamp", "risk_level"
    )
    return periods.select(
        "city_name",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        element_at(lit(list(RISK_LEVELS)), col("risk_level")).alias("risk_type"),
        "risk_level",
        col("row_count").alias("reading_count"),
    )


def risk_as_of_runs(observations: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Return the cities at risk as of each scheduled run, using only rows ingested before it.

    Observations ingested on the same day with no run between them are visible to the same runs,
    so only the latest is kept. This leaves a few states per city and day. Each at-risk state is
    joined to the runs on the days it spans, which avoids a cross join of cities and runs.
    """
    schedule = daily_runs.select(
        "run_id", "scheduled_at", date_of("scheduled_at").alias("day")
    )
    run_times_by_day = schedule.groupBy("day").agg(
        collect_set("scheduled_at").alias("run_times")
    )
    prior_run_count = expr(
        "array_size(filter(run_times, at -> at <= ingestion_timestamp))"
    )
    latest_reading = F.max(struct(*time_order(), "temperature_c", "wind_speed_ms"))
    ingestion_window = Window.partitionBy(*CITY_KEY).orderBy("known_from")
    load_date = date_of("ingestion_timestamp").alias("day")
    ingested = observations.select(
        *READING_KEY, *ARRIVAL_ORDER, "temperature_c", "wind_speed_ms", load_date
    )
    at_risk_states = (
        join_lookup(ingested, run_times_by_day, ["day"], split_by=["id"], how="left")
        .groupBy(*CITY_KEY, "day", prior_run_count)
        .agg(
            latest_reading.alias("newest"),
            F.min("ingestion_timestamp").alias("known_from"),
        )
        .withColumn("newest", F.max("newest").over(ingestion_window))
        .withColumn("known_until", lead("known_from").over(ingestion_window))
        .select(*CITY_KEY, "known_from", "known_until", "newest.*")
        .filter(is_at_risk())
    )
    first_day, last_day = schedule.agg(F.min("day"), F.max("day")).first()
    start = greatest(date_of("known_from"), lit(first_day).cast("date"))
    end = least(date_of("known_until"), lit(last_day).cast("date"))
    return (
        at_risk_states.withColumn(
            "day", explode(when(start <= end, sequence(start, end)))
        )
        .join(schedule, "day")
        .filter(
            "known_from < scheduled_at and (known_until < scheduled_at) is not true"
        )
        .select(
            "run_id",
            *CITY_KEY,
            "scheduled_at",
            "id",
            "api_timestamp",
            risk_type(),
            risk_level()
        )
    )
