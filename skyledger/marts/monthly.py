"""Monthly reports. Readings are deduplicated, so one that was ingested twice is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, when

from skyledger.functions.means import rounded_mean, rounded_ratio
from skyledger.functions.times import month_start
from skyledger.functions.weather import comfort_index, is_extreme_heat, rain_flag
from skyledger.observations import deduplicate_readings
from skyledger.schemas import METRIC_TYPE


def climate_rollup(observations: DataFrame) -> DataFrame:
    """Aggregate monthly temperature, heat and rain metrics by city, by country and overall."""
    measures = (
        "temperature_c",
        "temp_min_c",
        "temp_max_c",
        rain_flag().alias("rain_flag"),
    )
    group_columns = ["month_start", "country_code", "city_name"]
    # Grouping sets replicate each input row once per grain, so pre-aggregate by city first.
    city_totals = (
        deduplicate_readings(observations, "country_code", *measures)
        .groupBy(month_start("api_timestamp"), "country_code", "city_name")
        .agg(
            count("*").alias("readings"),
            count_if(is_extreme_heat()).alias("hot"),
            F.sum("rain_flag").alias("rainy"),
            F.sum("temperature_c").alias("total"),
            count("temperature_c").alias("measured"),
            F.min("temp_min_c").alias("low"),
            F.max("temp_max_c").alias("high"),
        )
    )
    grain = (
        when(grouping("country_code") == 1, "all")
        .when(grouping("city_name") == 1, "country")
        .otherwise("city")
    )
    metrics = {
        "reading_count": F.sum("readings"),
        "heat_readings": F.sum("hot"),
        "rain_readings": F.sum("rainy"),
        "avg_temperature_c": rounded_ratio(F.sum("total"), F.sum("measured")),
        "min_temperature_c": F.min("low").cast(METRIC_TYPE),
        "max_temperature_c": F.max("high").cast(METRIC_TYPE),
    }
    return (
        city_totals.groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("grain", *group_columns, *metrics)
    )


def day_night_comfort(observations: DataFrame) -> DataFrame:
    """Return the mean and maximum comfort index per city and month, split by day and night."""
    observed_at = col("api_timestamp")
    sunrise = col("sunrise_ts")
    sunset = col("sunset_ts")
    day_part = (
        when(sunrise.isNull() | sunset.isNull(), "unknown")
        .when((sunrise <= observed_at) & (observed_at < sunset), "day")
        .otherwise("night")
    )
    return (
        deduplicate_readings(
            observations, comfort_index().alias("comfort"), day_part.alias("day_part")
        )
        .filter("comfort is not null")
        .groupBy("city_name", month_start("api_timestamp"), "day_part")
        .agg(
            count("*").alias("reading_count"),
            rounded_mean("comfort").alias("avg_comfort"),
            F.max("comfort").alias("max_comfort"),
        )
    )
