"""Iterative imputation of missing daily temperatures from neighbouring places."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import explode, expr, lag, lit

from skyledger.functions.means import float_mean
from skyledger.functions.times import weather_date
from skyledger.operators.neighbourhoods import Neighbourhoods
from skyledger.sources.scratch import checkpoint, stored
from skyledger.spatial.places import per_place

_GAP_KEY_COLUMNS = ["city_key", "weather_date"]


def _find_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Return the missing dates between each place's first and last observed date."""
    city_window = Window.partitionBy("city_key").orderBy("weather_date")
    missing_dates = expr("sequence(date_add(previous, 1), date_sub(weather_date, 1))")
    return (
        daily_df.withColumn("previous", lag("weather_date").over(city_window))
        .filter("datediff(weather_date, previous) > 1")
        .select("city_key", "lat", "lon", explode(missing_dates).alias("weather_date"))
    )


def fill_gaps(
    observations: DataFrame, city_geo: DataFrame, radius_km: float = 30
) -> DataFrame:
    """Return each gap with its imputed neighbour mean and fill round, or nulls if left unfilled.

    A remaining gap had no neighbour with a value in the previous round, so each round needs
    only the values imputed in that previous round.
    """
    daily_mean = float_mean("temperature_c").alias("value")
    non_null_df = observations.filter("temperature_c is not null")
    frontier = checkpoint(
        per_place(non_null_df, city_geo, [weather_date()], daily_mean)
    )
    remaining_gaps = _find_missing_dates(frontier)
    neighbourhoods = Neighbourhoods(city_geo, radius_km)

    results = []
    for fill_round in count(1):
        neighbour_sums = neighbourhoods.sums_around(
            remaining_gaps, frontier, ["weather_date"], "value"
        )
        neighbour_means = neighbour_sums.selectExpr(
            *_GAP_KEY_COLUMNS, "lat", "lon", "nearby_sum / nearby_count as value"
        )
        estimates = stored(neighbour_means, "gaps")
        frontier = estimates.filter("value is not null")
        remaining_gaps = estimates.filter("value is null")
        if frontier.isEmpty():
            break
        results.append(frontier.withColumn("fill_round", lit(fill_round)))
    results.append(remaining_gaps.withColumn("fill_round", lit(None).cast("int")))
    return reduce(DataFrame.union, results).selectExpr(
        *_GAP_KEY_COLUMNS, "value as filled_c", "fill_round"
    )
