"""Job that refreshes all dashboard datasets from the stored marts."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from skyledger.dashboard import views
from skyledger.plans.marts import AT_RISK_MART, DAILY_MART, LATEST_MART
from skyledger.plans.steps import side_by_side
from skyledger.schemas import METRIC_TYPE, TIMESTAMP_TYPE
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DATA_SETS = {
    "city_ranking": (DAILY_MART, views.city_ranking),
    "city_list": (LATEST_MART, views.city_list),
    "daily_view": (DAILY_MART, views.daily_view),
    "daily_temp_long": (DAILY_MART, views.daily_temp_long),
    "latest_view": (LATEST_MART, views.latest_view),
    "current_comparison": (LATEST_MART, views.current_comparison),
    "risk_map": (AT_RISK_MART, views.risk_map),
}

OVERVIEW_SCHEMA = (
    f"city_name string, list_no bigint, temperature_c {METRIC_TYPE}, api_timestamp {TIMESTAMP_TYPE}, "
    "day_count bigint, bar_count bigint, temperature_rank bigint, wind_rank bigint, on_map boolean"
)


def _read_non_empty_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    mart_names = (LATEST_MART, DAILY_MART, AT_RISK_MART)
    marts = {name: warehouse.read(name) for name in mart_names if warehouse.has(name)}
    return {name: df for name, df in marts.items() if not df.isEmpty()}


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite the tables in the `dashboard` schema and return a per-city overview.

    Nothing is written if the latest or daily mart is missing or empty, as there is nothing to
    show. If no city is at risk, only the risk map is left empty.
    """
    marts = _read_non_empty_marts(warehouse)
    for name in (LATEST_MART, DAILY_MART):
        if name not in marts:
            log.warning("%s holds no data; the dashboard is not refreshed", name)
            return warehouse.spark.createDataFrame([], OVERVIEW_SCHEMA)
    if AT_RISK_MART not in marts:
        log.info("%s holds no data; the dashboard has no map", AT_RISK_MART)
        if warehouse.has("dashboard.risk_map"):
            warehouse.replace(
                "dashboard.risk_map", warehouse.read("dashboard.risk_map").limit(0)
            )

    def write_dataset(name: str) -> DataFrame:
        mart_name, build_view = DATA_SETS[name]
        return warehouse.replace(f"dashboard.{name}", build_view(marts[mart_name]))

    names = [name for name, (mart_name, _) in DATA_SETS.items() if mart_name in marts]
    datasets = side_by_side(
        warehouse.spark, [partial(write_dataset, name) for name in names]
    )
    return _build_overview(dict(zip(names, datasets)))


def _build_overview(datasets: dict[str, DataFrame]) -> DataFrame:
    def count_rows_per_city(dataset_name: str, alias: str) -> DataFrame:
        return datasets[dataset_name].groupBy("city_name").agg(count("*").alias(alias))

    overview_df = datasets["city_list"]
    markers_df = datasets.get("risk_map", overview_df.limit(0))
    for metrics_df in (
        datasets["current_comparison"].select("city_name", "temperature_c"),
        datasets["latest_view"].select("city_name", "api_timestamp"),
        count_rows_per_city("daily_view", "day_count"),
        count_rows_per_city("daily_temp_long", "bar_count"),
        datasets["city_ranking"].select("city_name", "temperature_rank", "wind_rank"),
        markers_df.select("city_name", lit(True).alias("on_map")),
    ):
        overview_df = overview_df.join(metrics_df, "city_name", "left")
    return overview_df.fillna({"on_map": False})
