"""Dashboard datasets, each derived from a single mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
)

from skyledger.functions.means import exact_ratio
from skyledger.operators.numbering import with_row_number
from skyledger.schemas import METRIC_TYPE

# Grouped bar chart label for each temperature column in the daily summary.
BAR_LABELS = {
    "min_temperature_c": "Minimum",
    "avg_temperature_c": "Average",
    "max_temperature_c": "Maximum",
}

# Map marker style per risk level: red, green, blue and radius in metres.
MARKER_FIELDS = ("color_r", "color_g", "color_b", "radius")
MARKERS = {
    1: (100, 180, 200, 20000),
    2: (255, 160, 60, 35000),
    3: (220, 60, 60, 50000),
}

# Maps each ranking metric to its column in the daily summary.
RANKED_METRICS = {"temperature": "avg_temperature_c", "wind": "avg_wind_speed_ms"}

_MEASURES = (
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
)


def _cast_measures(*measures: str) -> list[Column]:
    return [col(name).cast(METRIC_TYPE).alias(name) for name in measures]


def latest_view(latest: DataFrame) -> DataFrame:
    """Return the latest observations sorted by city, with measures at two decimal places."""
    return latest.withColumns(dict(zip(_MEASURES, _cast_measures(*_MEASURES)))).orderBy(
        "city_name"
    )


def daily_view(summary: DataFrame) -> DataFrame:
    """Sort the daily summary by date (nulls last), then by city."""
    return summary.orderBy(asc_nulls_last("weather_date"), "city_name")


def city_list(cities: DataFrame) -> DataFrame:
    """Return the distinct city names for the city selector, numbered in code point order."""
    return with_row_number(
        cities.select("city_name").dropna().distinct(), ["city_name"], "list_no"
    )


def default_city(cities: DataFrame) -> str | None:
    """Return the first city in the selector, or None if there are no cities."""
    return cities.agg(F.min("city_name")).first()[0]


def city_kpis(latest: DataFrame, city: str | None) -> DataFrame:
    """Return the four KPIs for a city, or an empty DataFrame if the city is unknown."""
    kpi_cols = _cast_measures(
        "temperature_c", "feels_like_c", "humidity_pct", "wind_speed_ms"
    )
    return latest.filter(col("city_name") == city).select(
        "city_name", "api_timestamp", *kpi_cols
    )


def city_daily_series(summary: DataFrame, city: str | None) -> DataFrame:
    """Return a city's daily time series for the line chart, sorted by date."""
    return daily_view(summary.filter(col("city_name") == city))


def daily_temp_long(summary: DataFrame) -> DataFrame:
    """Unpivot daily min, average and max temperatures to one row per bar, keeping nulls."""
    value_cols = [col(name).alias(label) for name, label in BAR_LABELS.items()]
    return summary.unpivot(
        ["city_name", "weather_date"], value_cols, "metric", "temperature_c"
    )


def city_ranking(summary: DataFrame, sort_by: str = "temperature") -> DataFrame:
    """Rank cities by each of `RANKED_METRICS`, weighting days equally, and sort by `sort_by`.

    Each metric is the mean of the daily means, rounded half-even. Nulls rank last.
    """
    if sort_by not in RANKED_METRICS:
        raise ValueError(
            f"cities are ranked by {' or '.join(RANKED_METRICS)}, not by {sort_by}"
        )
    mean_cols = [
        bround(exact_ratio(F.sum(name), count(name)), 2).cast(METRIC_TYPE).alias(name)
        for name in RANKED_METRICS.values()
    ]
    ranked_df = summary.groupBy("city_name").agg(*mean_cols)
    # Assigning row numbers also sorts the rows, so rank by `sort_by` last.
    for metric in [*(RANKED_METRICS.keys() - {sort_by}), sort_by]:
        order_by = [desc_nulls_last(RANKED_METRICS[metric]), "city_name"]
        ranked_df = with_row_number(ranked_df, order_by, f"{metric}_rank")
    rank_cols = (f"{metric}_rank" for metric in RANKED_METRICS)
    return ranked_df.select("city_name", *RANKED_METRICS.values(), *rank_cols)


def current_comparison(latest: DataFrame) -> DataFrame:
    """Return the current conditions in all cities for comparison."""
    return latest.select(
        "city_name", *_cast_measures(*_MEASURES), "weather_main", "weather_description"
    )


def risk_map(at_risk: DataFrame) -> DataFrame:
    """Build a map marker for each at-risk city with coordinates. Null risk levels default to 1."""
    level = coalesce(col("risk_level").cast("int"), lit(1))
    marker_cols = [
        when(level >= 3, high).when(level == 2, medium).otherwise(low).alias(name)
        for name, low, medium, high in zip(MARKER_FIELDS, *MARKERS.values())
    ]
    return at_risk.dropna(subset=["lat", "lon"]).select(
        "city_name",
        "lat",
        "lon",
        *_cast_measures("temperature_c", "wind_speed_ms"),
        "risk_type",
        level.alias("risk_level"),
        *marker_cols,
    )
