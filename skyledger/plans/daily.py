"""Daily pipeline that runs the ingest, transform and mart stages as one restartable application."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from skyledger.marts.staging import staging_query
from skyledger.plans.ingest import RAW_TABLE, RawLayer, read_landed
from skyledger.plans.marts import (
    AT_RISK_MART,
    DAILY_MART,
    LATEST_MART,
    STAGING_VIEW,
    rebuild_marts,
    read_marts,
    table_sizes,
)
from skyledger.plans.steps import Ledger
from skyledger.plans.transform import INTERMEDIATE_TABLE, replace_intermediate
from skyledger.quality.checks import check_layers
from skyledger.settings import require_settings
from skyledger.sources.cities import read_city_geo
from skyledger.sources.files import Folder
from skyledger.sources.scratch import shared_folder
from skyledger.sources.tables import DEFAULT_GRAIN
from skyledger.sources.warehouse import Schemas, Warehouse

REPORT_TABLE = "quality.report"


@dataclass(frozen=True)
class DailySettings:
    """Configuration for a daily run.

    Attributes:
        run: Run identifier, such as its date. Reusing an identifier resumes that run.
        warehouse: Root folder of all tables.
        landing: Landing folder containing the API responses to load.
        landing_format: "parquet", or "json" for JSON Lines.
        city_geo: Path to the coordinate lookup. Defaults to the built-in list of cities.
        grain: Partition granularity of a new raw table, either "day" or "month".
        deduplicated_marts: Build the marts from the intermediate table instead of the raw table.
        checks: Add a final stage that validates every stored layer and writes `REPORT_TABLE`.
        schemas: Catalog schemas in which the tables are registered.
        is_scratch: The warehouse is temporary, so other warehouses may reuse its catalog names.
    """

    run: str
    warehouse: str
    landing: str
    landing_format: str = "parquet"
    city_geo: str | None = None
    grain: str = DEFAULT_GRAIN
    deduplicated_marts: bool = False
    checks: bool = False
    schemas: Schemas = Schemas()
    is_scratch: bool = False


def run_daily(
    spark: SparkSession,
    settings: DailySettings,
    on_written: Callable[[str], None] | None = None,
) -> Warehouse:
    """Run the stages in order, skipping steps completed by an earlier attempt of the same run.

    A failing stage raises, so downstream stages never read partial output. Failed data quality
    checks are reported without raising; use `has_failed_checks` to get the outcome.
    """
    require_settings(
        run=settings.run, warehouse=settings.warehouse, landing=settings.landing
    )
    shared_folder(spark)
    city_geo = read_city_geo(spark, settings.city_geo)
    warehouse = Warehouse(
        Folder(spark, settings.warehouse), settings.schemas, settings.is_scratch
    )
    ledger = Ledger(_run_folder(warehouse, settings.run), on_written)
    raw_layer = RawLayer(warehouse, settings.grain)

    landing = Folder(spark, settings.landing)
    ledger.run(
        "ingest", lambda: raw_layer.load(read_landed(landing, settings.landing_format))
    )
    ledger.run(
        "transform",
        lambda: replace_intermediate(warehouse, raw_layer.observations.read()),
    )
    source_table = publish_mart_source(warehouse, settings.deduplicated_marts)
    rebuild_marts(warehouse, source_table, city_geo, ledger)
    if settings.checks:
        ledger.run(
            "checks", lambda: _run_quality_checks(warehouse, city_geo, settings.run)
        )
    return warehouse


def has_failed_checks(warehouse: Warehouse, run_id: str) -> bool:
    """Return whether any data quality check failed in the given run."""
    return "failed" in (_run_folder(warehouse, run_id) / "_outcome").names()


def _run_folder(warehouse: Warehouse, run_id: str) -> Folder:
    return warehouse.root / "_runs" / run_id


def _run_quality_checks(warehouse: Warehouse, city_geo: DataFrame, run_id: str) -> None:
    report = check_layers(
        _read_observation_layers(warehouse), read_marts(warehouse), city_geo, warehouse
    )
    has_passed = warehouse.replace(REPORT_TABLE, report).first().run_passed
    (_run_folder(warehouse, run_id) / "_outcome").mark(
        "passed" if has_passed else "failed"
    )


def _read_observation_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "raw": RawLayer(warehouse).observations.read(),
        "intermediate": warehouse.read(INTERMEDIATE_TABLE),
    }


def publish_mart_source(warehouse: Warehouse, deduplicated: bool) -> str:
    """Register the marts' source table in the catalog and return its catalog name."""
    if deduplicated:
        warehouse.publish(INTERMEDIATE_TABLE)
        return warehouse.catalog_name(INTERMEDIATE_TABLE)
    RawLayer(warehouse).publish()
    return warehouse.catalog_name(RAW_TABLE)


def publish_all(warehouse: Warehouse) -> None:
    """Register all stored warehouse tables and the staging view in the session catalog."""
    RawLayer(warehouse).publish()
    warehouse.publish_view(
        STAGING_VIEW, staging_query(warehouse.catalog_name(RAW_TABLE))
    )
    for layer in ("intermediate", "marts", "dashboard", "quality", "clean"):
        warehouse.publish_layer(layer)


def layer_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the stage, row count and city count of the raw, intermediate and mart tables."""
    tables = _read_observation_layers(warehouse) | read_marts(warehouse)
    city_dfs = {name: df.select("city_name") for name, df in tables.items()}
    name_col = col("table_name")
    stage = when(name_col == "raw", "ingest").when(
        name_col == "intermediate", "transform"
    )
    return table_sizes(city_dfs, "table_name").select(
        name_col, stage.otherwise("marts").alias("stage"), "row_count", "city_count"
    )


def city_states(warehouse: Warehouse) -> DataFrame:
    """Return each city's row count per layer, latest reading and risk level."""

    def count_rows_by_city(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("city_name").agg(count("*").alias(count_col))

    states_df = count_rows_by_city(RawLayer(warehouse).observations.read(), "raw_rows")
    for layer_df in (
        count_rows_by_city(warehouse.read(INTERMEDIATE_TABLE), "intermediate_rows"),
        count_rows_by_city(warehouse.read(DAILY_MART), "summary_rows"),
        warehouse.read(LATEST_MART).select(
            "city_name", "api_timestamp", "temperature_c"
        ),
        warehouse.read(AT_RISK_MART).select("city_name", "risk_level"),
    ):
        states_df = states_df.join(layer_df, "city_name", "left")
    return states_df
