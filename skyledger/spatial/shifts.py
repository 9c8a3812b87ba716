"""Detect and correct persistent level shifts at a station, such as those caused by relocation.

Weather shared with neighbours cancels out of the residual against them; a change at the station
does not. The residual series is split repeatedly at the best-fitting change point (binary
segmentation), and historical values are adjusted to the current level.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    get_json_object,
    hour,
    lag,
    lit,
    lower,
    max_by,
    median,
    min_by,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from skyledger.functions.means import float_mean
from skyledger.functions.times import date_of, round_to_hour, weather_date
from skyledger.functions.weather import is_in_valid_range
from skyledger.marts.series import SERIES_COLUMNS
from skyledger.operators.lookups import join_lookup
from skyledger.operators.neighbourhoods import Neighbourhoods
from skyledger.schemas import METRIC_TYPE
from skyledger.sources.scratch import checkpoint
from skyledger.spatial.places import per_place

RADIUS_KM = 60
MIN_NEIGHBOURS = 2
# Minimum number of days on each side of a shift, and its minimum magnitude.
MIN_SEGMENT_DAYS = 10
MIN_SHIFT_C = 1.5
# The threshold is high because many candidate days are tested and local weather can last weeks.
# It is much lower on a day when the provider changed the station ID, which indicates a relocation.
MIN_T_STATISTIC = 12
MIN_T_STATISTIC_IF_RENUMBERED = 4


class ShiftDetectionResult(NamedTuple):
    """The result of shift detection.

    Attributes:
        shifts: Each shift's start date, size, days before and after, and station ID change flag.
        checked: The city_key of each place with enough days of neighbour data to detect a shift.
    """

    shifts: DataFrame
    checked: DataFrame


def _add_neighbour_residuals(
    neighbourhoods: Neighbourhoods, hourly_df: DataFrame
) -> DataFrame:
    """Add `excess` (value minus neighbour mean) and `habit` (mean excess by place and hour of day)."""
    neighbour_count = col("nearby_count") - 1
    residual = col("value") - (col("nearby_sum") - col("value")) / neighbour_count
    hour_of_day_window = Window.partitionBy("city_key", hour("hour_at"))
    return (
        neighbourhoods.sums_around(hourly_df, hourly_df, ["hour_at"], "value")
        .select(
            *hourly_df.columns,
            when(neighbour_count >= MIN_NEIGHBOURS, residual).alias("excess"),
        )
        .withColumn("habit", avg("excess").over(hour_of_day_window))
    )


def _compute_daily_residuals(
    observations: DataFrame, city_geo: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compute the median bias-corrected residual and the latest station ID per place and day.

    The set of reporting neighbours varies by hour, and some are consistently warmer than others.
    A first pass therefore removes each place's bias, and a second compares the debiased values.
    """
    hourly_df = checkpoint(
        per_place(
            observations.filter(is_in_valid_range("temperature_c")),
            city_geo,
            [round_to_hour("api_timestamp").alias("hour_at")],
            float_mean("temperature_c").alias("value"),
            F.max(get_json_object("raw_payload", "$.id").try_cast("bigint")).alias(
                "number"
            ),
        )
    )
    debiased_df = checkpoint(
        _add_neighbour_residuals(neighbourhoods, hourly_df)
        .withColumn("value", expr("value - zeroifnull(habit)"))
        .select(*hourly_df.columns)
    )
    return (
        _add_neighbour_residuals(neighbourhoods, debiased_df)
        .filter("excess is not null")
        .groupBy("city_key", "lat", "lon", date_of("hour_at").alias("day"))
        .agg(
            median(expr("excess - habit")).alias("excess"),
            max_by("number", "hour_at").alias("number"),
        )
    )


def _mark_renumberings(daily_df: DataFrame) -> DataFrame:
    """Replace `number` with `renumbered`, which flags the first day of a persistent station ID."""
    station_id_window = Window.partitionBy("city_key", "number")
    is_first_day = col("day") == F.min("day").over(station_id_window)
    is_persistent = count("number").over(station_id_window) >= MIN_SEGMENT_DAYS
    return daily_df.withColumn("renumbered", is_first_day & is_persistent).drop(
        "number"
    )


def _add_best_change_point(daily_df: DataFrame) -> DataFrame:
    """Add `cut`: the date of the best change point in each `segment`, or null if none qualifies."""
    segment_window = Window.partitionBy("city_key", "segment")
    preceding_window = segment_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    t_threshold = when(col("renumbered"), MIN_T_STATISTIC_IF_RENUMBERED).otherwise(
        MIN_T_STATISTIC
    )
    is_shift = (
        (expr("least(n_before, n - n_before)") >= MIN_SEGMENT_DAYS)
        & (F.abs("step") >= MIN_SHIFT_C)
        & (
            expr("explained * (n - 2)")
            >= t_threshold**2 * expr("n * variance - explained")
        )
    )
    ranking_key = when(is_shift, struct("renumbered", "explained", "day"))
    return (
        daily_df.select(
            "*",
            count("*").over(segment_window).alias("n"),
            avg("excess").over(segment_window).alias("mean"),
            var_pop("excess").over(segment_window).alias("variance"),
            count("*").over(preceding_window).alias("n_before"),
            avg("excess").over(preceding_window).alias("mean_before"),
        )
        .withColumn("step", expr("(mean - mean_before) * n / (n - n_before)"))
        .withColumn("explained", expr("step * step * n_before * (n - n_before) / n"))
        .select(
            *daily_df.columns,
            F.max(ranking_key).over(segment_window)["day"].alias("cut"),
        )
    )


def _assign_segments(daily_df: DataFrame) -> DataFrame:
    """Add `segment` (the latest shift date as of each row, or null) and the place's `has_shift`."""
    daily_df = daily_df.withColumn("segment", lit(None).cast("date"))
    final_segments = []
    while not final_segments or not daily_df.isEmpty():
        with_change_points = checkpoint(_add_best_change_point(daily_df))
        final_segments.append(
            with_change_points.filter("cut is null").withColumn(
                "has_shift", lit(bool(final_segments))
            )
        )
        daily_df = (
            with_change_points.filter("cut is not null")
            .withColumn("segment", expr("if(day >= cut, cut, segment)"))
            .drop("cut")
        )
    return reduce(DataFrame.union, final_segments)


def find_shifts(observations: DataFrame, city_geo: DataFrame) -> ShiftDetectionResult:
    """Detect persistent level shifts in the history of every place that has neighbours."""
    neighbourhoods = Neighbourhoods(city_geo, RADIUS_KM)
    daily_df = _assign_segments(
        _mark_renumberings(
            _compute_daily_residuals(observations, city_geo, neighbourhoods)
        )
    )
    segment_mean = avg("excess").over(Window.partitionBy("city_key", "segment"))
    daily_df = checkpoint(daily_df.withColumn("level", segment_mean))
    # A neighbour's shift appears in the residual with the opposite sign, so add it back.
    adjusted_residual = expr(
        "excess + zeroifnull(try_divide(nearby_sum - level, nearby_count - 1))"
    )
    city_window = Window.partitionBy("city_key").orderBy("segment")
    shifts = (
        neighbourhoods.sums_around(
            daily_df.filter("has_shift"), daily_df, ["day"], "level"
        )
        .groupBy("city_key", "segment")
        .agg(
            median(adjusted_residual).alias("level"),
            count("*").alias("days_after"),
            min_by("renumbered", "day").alias("renumbered"),
        )
        .select(
            "city_key",
            col("segment").alias("shift_date"),
            (col("level") - lag("level").over(city_window))
            .cast(METRIC_TYPE)
            .alias("shift_c"),
            lag("days_after").over(city_window).alias("days_before"),
            "days_after",
            "renumbered",
        )
        .filter("shift_c is not null")
    )
    checked_cities = (
        daily_df.groupBy("city_key")
        .count()
        .filter(col("count") >= 2 * MIN_SEGMENT_DAYS)
    )
    return ShiftDetectionResult(shifts, checked_cities.select("city_key"))


def apply_shift_corrections(
    observations: DataFrame, detection_result: ShiftDetectionResult
) -> DataFrame:
    """Correct each observation by the sum of its place's later shifts, and add the next shift date.

    `is_checked` distinguishes places with no shifts from those with too little data to detect any.
    """
    history = observations.select(
        *SERIES_COLUMNS, lower("city_name").alias("city_key"), weather_date()
    )
    # The arrays stay small: a place has at most one shift per `MIN_SEGMENT_DAYS` days.
    shifts_by_city = detection_result.shifts.groupBy("city_key").agg(
        collect_list(struct("shift_date", "shift_c")).alias("shifts")
    )
    shifts_by_city = detection_result.checked.withColumn("is_checked", lit(True)).join(
        shifts_by_city, "city_key", "left"
    )
    correction_sql = f"aggregate(later, 0::{METRIC_TYPE}, (sum, shift) -> (sum + shift.shift_c)::{METRIC_TYPE})"
    return (
        join_lookup(history, shifts_by_city, ["city_key"], split_by=["id"], how="left")
        .withColumn(
            "later", expr("filter(shifts, shift -> shift.shift_date > weather_date)")
        )
        .withColumn("correction_c", zeroifnull(expr(correction_sql)))
        .selectExpr(
            *SERIES_COLUMNS,
            "array_min(later.shift_date) as next_shift_date",
            "correction_c",
            f"cast(temperature_c + correction_c as {METRIC_TYPE}) as corrected_c",
            "is_checked is true as is_checked",
        )
    )
