"""City ranking marts, derived from the totals per city or per city and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_first, row_number

from skyledger.marts.daily import extreme_days
from skyledger.operators.numbering import with_row_number
from skyledger.operators.totals import mean_of


def _rank_by_mean(cities: DataFrame, measure: str, alias: str) -> DataFrame:
    means = cities.select("city_name", mean_of(measure).alias(alias))
    return with_row_number(means, [desc_nulls_first(alias), "city_name"], "rank_no")


def hottest_cities(cities: DataFrame) -> DataFrame:
    """Rank all cities by mean maximum temperature, descending with nulls first."""
    return _rank_by_mean(cities, "temp_max_c", "avg_temp_max")


def windiest_cities(cities: DataFrame) -> DataFrame:
    """Rank all cities by mean wind speed, descending with nulls first."""
    return _rank_by_mean(cities, "wind_speed_ms", "avg_wind")


def hottest_per_day(days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cities by maximum temperature for each date.

    Spark applies the limit per task before the shuffle, so no task receives all cities for a date.
    """
    rank_window = Window.partitionBy("weather_date").orderBy(
        desc("max_temp"), "city_name"
    )
    return (
        extreme_days(days)
        .filter("weather_date is not null and max_temp is not null")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("weather_date", col("rank_no").cast("bigint"), "city_name", "max_temp")
    )
