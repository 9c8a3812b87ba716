"""Entry points that run each spatial analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.inputs import city_geo, raw_observations
from skyledger.spatial import consistency, gaps, grid, nearest, shifts


def _read_input_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return raw_observations(spark, data_dir), city_geo(spark, data_dir)


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five nearest neighbours within 100 km."""
    return nearest.find_nearest_neighbours(city_geo(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures more than 8 degrees from the median of the other cities within 50 km."""
    return consistency.find_temperature_outliers(*_read_input_tables(spark, data_dir))


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the latest temperatures onto a 0.1-degree grid."""
    return grid.temperature_grid(*_read_input_tables(spark, data_dir))


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures from the cities within 30 km."""
    return gaps.fill_gaps(*_read_input_tables(spark, data_dir))


def station_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and size of each city's temperature shifts relative to its neighbours."""
    return shifts.find_shifts(*_read_input_tables(spark, data_dir)).shifts


def station_shift_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust every observed temperature to its station's current level.

    Returns one row per raw row. correction_c is the sum of the shifts detected after the row's date
    (0 if none), and corrected_c is the temperature plus that correction. is_checked is false
    where a city lacks the coordinates, neighbours or history needed for shift detection.
    """
    detection_result = shifts.find_shifts(*_read_input_tables(spark, data_dir))
    return shifts.apply_shift_corrections(
        raw_observations(spark, data_dir), detection_result
    )
