"""Marts with one row per observation."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, lag

from skyledger.functions.weather import comfort_index
from skyledger.observations import CITY_KEY, time_order
from skyledger.operators.slices import Slices
from skyledger.schemas import METRIC_TYPE

SERIES_COLUMNS = ("id", "city_name", "api_timestamp", "temperature_c")

# The trend averages the current row and this many preceding rows, regardless of time gaps.
TREND_LOOKBACK = 6


def series_figures(in_order: WindowSpec) -> dict[str, Column]:
    """Return the seven-row rolling mean temperature (ignoring nulls) and the row-to-row change."""
    hundredths = (col("temperature_c") * 100).cast("bigint")
    change = col("temperature_c") - lag("temperature_c").over(in_order)
    return {
        "temp_7d_avg": avg(hundredths).over(in_order.rowsBetween(-TREND_LOOKBACK, 0))
        / 100,
        "temp_change": change.cast(METRIC_TYPE),
    }


def temperature_series(staged: DataFrame) -> DataFrame:
    """Add the `series_figures` columns to each observation, so two marts share a single sort."""
    df = staged.select(*SERIES_COLUMNS, "ingestion_timestamp")
    with_metrics = Slices(df, CITY_KEY, time_order()).with_lookback(
        df, TREND_LOOKBACK, series_figures
    )
    return with_metrics.drop("ingestion_timestamp")


def temperature_variation(series: DataFrame) -> DataFrame:
    """Select the change since each city's previous observation from `temperature_series`."""
    return series.select(*SERIES_COLUMNS, "temp_change")


def temperature_trend(series: DataFrame) -> DataFrame:
    """Select each city's seven-observation trailing mean from `temperature_series`."""
    return series.select(*SERIES_COLUMNS, "temp_7d_avg")


def comfort(staged: DataFrame) -> DataFrame:
    """Compute each observation's comfort index from its temperature and humidity."""
    return staged.select(
        *SERIES_COLUMNS, "humidity_pct", comfort_index().alias("comfort_index")
    )
