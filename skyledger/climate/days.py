"""Daily reports per city, computed from deduplicated readings."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, unix_date

from skyledger.functions.means import float_mean, rounded_mean
from skyledger.functions.times import weather_date
from skyledger.functions.weather import is_extreme_heat, is_in_valid_range
from skyledger.observations import CITY_KEY, CITY_DAY_KEY, deduplicate_readings
from skyledger.schemas import METRIC_TYPE


def city_date_window() -> WindowSpec:
    """Return a per-city window ordered by epoch day, so range frames count calendar days."""
    return Window.partitionBy(*CITY_KEY).orderBy(unix_date("weather_date"))


def valid_daily_means(observations: DataFrame) -> DataFrame:
    """Compute the unrounded `mean_c` of valid temperatures for each city and day that has any."""
    return (
        deduplicate_readings(observations, "temperature_c")
        .filter(is_in_valid_range("temperature_c"))
        .groupBy(*CITY_KEY, weather_date())
        .agg(float_mean("temperature_c").alias("mean_c"))
    )


def calendar_trend(observations: DataFrame) -> DataFrame:
    """Compute daily mean temperature, its day-over-day change and its 7-day moving average."""
    prev_day_avg = F.max("avg_temperature_c").over(
        city_date_window().rangeBetween(-1, -1)
    )
    week_window = city_date_window().rangeBetween(-6, 0)
    return (
        deduplicate_readings(observations, "temperature_c")
        .filter("temperature_c is not null")
        .groupBy(*CITY_KEY, weather_date())
        .agg(rounded_mean("temperature_c").alias("avg_temperature_c"))
        .select(
            "*",
            (col("avg_temperature_c") - prev_day_avg)
            .cast(METRIC_TYPE)
            .alias("day_change"),
            (
                F.sum("avg_temperature_c").over(week_window).cast("double")
                / count("*").over(week_window)
            ).alias("week_avg"),
            count("*").over(week_window).alias("day_count"),
        )
    )


def heat_waves(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive extreme-heat days and the time each first reached its peak."""
    # Gaps and islands: date minus row number is constant within a streak of consecutive days.
    streak_id = unix_date("weather_date") - row_number().over(city_date_window())
    peak_sort_key = struct((-col("temperature_c")).alias("negated"), "api_timestamp")
    return (
        deduplicate_readings(observations, "temperature_c")
        .filter(is_extreme_heat())
        .groupBy(*CITY_KEY, weather_date())
        .agg(F.min(peak_sort_key).alias("peak"))
        .withColumn("spell", streak_id)
        .groupBy(*CITY_KEY, "spell")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            count("*").alias("day_count"),
            (-F.min("peak")["negated"]).alias("peak_temperature_c"),
            F.min("peak")["api_timestamp"].alias("peak_at"),
        )
        .filter(col("day_count") >= min_days)
        .drop("spell")
    )


def record_highs(observations: DataFrame) -> DataFrame:
    """Return the days on which a city set a new record high, along with the previous record."""
    prior_days_window = city_date_window().rowsBetween(Window.unboundedPreceding, -1)
    record_sort_key = struct("max_temp", -unix_date("weather_date"), "weather_date")
    return (
        deduplicate_readings(observations, "temp_max_c")
        .filter("temp_max_c is not null")
        .groupBy(*CITY_KEY, weather_date())
        .agg(F.max("temp_max_c").alias("max_temp"))
        .withColumn("record", F.max(record_sort_key).over(prior_days_window))
        .filter("max_temp > record.max_temp")
        .select(
            *CITY_DAY_KEY,
            "max_temp",
            col("record.max_temp").alias("previous_record"),
            col("record.weather_date").alias("previous_date"),
        )
    )
