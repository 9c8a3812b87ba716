"""Batch job that publishes the staging view and rebuilds the twelve mart tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, lit

from skyledger.marts import current, daily, outliers, rankings, series, totals
from skyledger.marts.staging import staging_query
from skyledger.observations import CITY_KEY, CITY_DAY_KEY
from skyledger.plans.steps import Ledger, side_by_side
from skyledger.sources.warehouse import Warehouse

STAGING_VIEW = "staging.stg_weather"
DAY_TOTALS_TABLE = "intermediate.day_totals"
SERIES_TABLE = "intermediate.temperature_series"
LATEST_MART = "marts.weather_latest_by_city"
DAILY_MART = "marts.weather_daily_summary"
AT_RISK_MART = "marts.cities_at_risk"

# One measure per mart, summed as a control total to reconcile two builds.
CONTROL_MEASURES = {
    "anomaly_detection_temp_cities": "temperature_c",
    "cities_at_risk": "risk_level",
    "climate_comfort_index": "comfort_index",
    "daily_temperature_variation": "abs(temp_change)",
    "days_extreme_heat": "temperature_c",
    "extreme_days": "max_temp",
    "ranking_hot_cities": "avg_temp_max",
    "temperature_trend": "temp_7d_avg",
    "weather_daily_summary": "avg_temperature_c",
    "weather_latest_by_city": "temperature_c",
    "weather_type_day": "if(weather_type = 'Normal', 0, 1)",
    "windiest_cities": "avg_wind",
}

# Primary key columns of each mart.
MART_KEYS = {
    "anomaly_detection_temp_cities": ("id",),
    "cities_at_risk": CITY_KEY,
    "climate_comfort_index": ("id",),
    "daily_temperature_variation": ("id",),
    "days_extreme_heat": ("id",),
    "extreme_days": CITY_DAY_KEY,
    "ranking_hot_cities": CITY_KEY,
    "temperature_trend": ("id",),
    "weather_daily_summary": CITY_DAY_KEY,
    "weather_latest_by_city": CITY_KEY,
    "weather_type_day": CITY_DAY_KEY,
    "windiest_cities": CITY_KEY,
}


def rebuild_marts(
    warehouse: Warehouse,
    source_table: str,
    city_geo: DataFrame,
    ledger: Ledger | None = None,
) -> None:
    """Rebuild every mart from the catalog table `source_table` into the warehouse's schemas.

    The observations are aggregated once and sorted once, and most marts are derived from those two
    results. With a ledger, each table is recorded after its write and recorded tables are skipped.
    """
    staged_df = warehouse.publish_view(STAGING_VIEW, staging_query(source_table))
    base_builders = {
        SERIES_TABLE: partial(series.temperature_series, staged_df),
        DAY_TOTALS_TABLE: partial(totals.day_totals, staged_df),
        LATEST_MART: partial(current.latest_by_city, staged_df),
        "marts.climate_comfort_index": partial(series.comfort, staged_df),
        "marts.days_extreme_heat": partial(outliers.extreme_heat, staged_df),
    }
    _replace_all(warehouse, base_builders, ledger)

    series_df, day_totals_df, latest_df = map(
        warehouse.read, (SERIES_TABLE, DAY_TOTALS_TABLE, LATEST_MART)
    )
    city_totals_df = totals.city_totals_from_days(day_totals_df)
    derived_builders = {
        "marts.anomaly_detection_temp_cities": partial(
            outliers.temperature_anomalies, staged_df, city_totals_df
        ),
        "marts.ranking_hot_cities": partial(rankings.hottest_cities, city_totals_df),
        "marts.windiest_cities": partial(rankings.windiest_cities, city_totals_df),
        "marts.temperature_trend": partial(series.temperature_trend, series_df),
        "marts.daily_temperature_variation": partial(
            series.temperature_variation, series_df
        ),
        DAILY_MART: partial(daily.daily_summary, day_totals_df),
        "marts.weather_type_day": partial(daily.day_types, day_totals_df),
        "marts.extreme_days": partial(daily.extreme_days, day_totals_df),
        AT_RISK_MART: partial(current.cities_at_risk, latest_df, city_geo),
    }
    _replace_all(warehouse, derived_builders, ledger)


def _replace_all(
    warehouse: Warehouse,
    builders: dict[str, Callable[[], DataFrame]],
    ledger: Ledger | None,
) -> None:
    def rebuild(name: str) -> None:
        warehouse.replace(name, builders[name]())
        if ledger:
            ledger.record(name)

    finished = ledger.finished() if ledger else set()
    steps = [
        partial(warehouse.publish if name in finished else rebuild, name)
        for name in builders
    ]
    side_by_side(warehouse.spark, steps)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all stored marts, keyed by unqualified table name."""
    return {name: warehouse.read(f"marts.{name}") for name in CONTROL_MEASURES}


def table_sizes(
    tables: dict[str, DataFrame], name_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row count, distinct city count and `aggregates` per table, including empty ones.

    Table names go in `name_col`. The tables must have the same columns, including city_name.
    """
    labeled_dfs = [
        df.withColumns({name_col: lit(name), "_is_row": lit(True)})
        for name, df in tables.items()
    ]
    table_names_df = (
        labeled_dfs[0].sparkSession.tvf.explode(lit(list(tables))).toDF(name_col)
    )
    return (
        reduce(DataFrame.unionByName, labeled_dfs)
        .unionByName(table_names_df, allowMissingColumns=True)
        .groupBy(name_col)
        .agg(
            count("_is_row").alias("row_count"),
            countDistinct("city_name").alias("city_count"),
            *aggregates,
        )
    )


def control_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct city count and control measure sum of each mart."""
    # Sum as decimal because a sum of doubles depends on row order.
    measure_dfs = {
        name: df.selectExpr(
            "city_name", f"cast({CONTROL_MEASURES[name]} as decimal(32,12)) as m"
        )
        for name, df in marts.items()
    }
    return table_sizes(
        measure_dfs, "mart", F.sum("m").cast("double").alias("measure_sum")
    )
