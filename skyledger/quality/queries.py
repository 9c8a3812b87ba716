"""Entry points that run each data quality report on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import checks, coverage, names, payloads, repair, sensors
from skyledger.sources import inputs
from skyledger.sources.inputs import city_geo, raw_observations
from skyledger.sources.scratch import new_folder
from skyledger.sources.warehouse import Warehouse


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that are incomplete, duplicated, implausible or from an unknown city."""
    raw = raw_observations(spark, data_dir)
    lookup_df = city_geo(spark, data_dir)
    return checks.run_checks(raw, lookup_df, new_folder(spark, "failures"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and ingestion delay for each city."""
    return coverage.freshness(raw_observations(spark, data_dir))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracked cities that each daily run failed to fetch, so they can be retried."""
    return coverage.missed_fetches(
        inputs.api_responses(spark, data_dir),
        inputs.tracked_cities(spark, data_dir),
        inputs.daily_runs(spark, data_dir),
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a city has no observations."""
    return coverage.reading_gaps(raw_observations(spark, data_dir))


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw column values that no longer match their stored payload."""
    return payloads.find_payload_mismatches(raw_observations(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types found in each month's payloads."""
    return payloads.schema_drift(raw_observations(spark, data_dir))


def repeated_pull_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate readings bias each daily mean temperature."""
    return sensors.repeated_pull_bias(raw_observations(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings with an identical temperature."""
    return sensors.find_stuck_runs(raw_observations(spark, data_dir))


def city_geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which observed names have coordinates, and which coordinates are never observed."""
    return names.geo_coverage(
        raw_observations(spark, data_dir), city_geo(spark, data_dir)
    )


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observed city name to its canonical spelling."""
    return names.name_variants(raw_observations(spark, data_dir))


def city_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names by the provider's place ids, so a renamed city resolves to a single entity."""
    return names.group_city_aliases(raw_observations(spark, data_dir))


def repair_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, standardize names, convert Kelvin and set invalid values to null."""
    warehouse = Warehouse.scratch(spark, "clean")
    return repair.replace_clean_table(warehouse, raw_observations(spark, data_dir))


def city_geo_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill cities missing from the coordinate lookup using their reported coordinates."""
    lookup_df = repair.backfill_city_geo(
        raw_observations(spark, data_dir), city_geo(spark, data_dir)
    )
    return Warehouse.scratch(spark, "lookup").replace(repair.LOOKUP_TABLE, lookup_df)
