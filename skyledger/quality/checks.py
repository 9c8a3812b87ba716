"""Data quality checks for the marts and the observation tables they are built from."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.weather import is_in_valid_range
from skyledger.observations import ARRIVAL_ORDER, READING_GROUP_KEY
from skyledger.operators.lookups import join_lookup
from skyledger.plans.marts import MART_KEYS
from skyledger.plans.steps import side_by_side
from skyledger.sources.files import Folder
from skyledger.sources.tables import SnapshotTable
from skyledger.sources.warehouse import Warehouse

REPEATED_READING = "repeated_reading"
UNKNOWN_CITY = "unknown_city"
FAILURE_SCHEMA = "id bigint, check_name string"


def row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check. A null result counts as a pass."""
    return {
        "missing_time": isnull("api_timestamp"),
        "missing_temperature": isnull("temperature_c"),
        "future_reading": expr("api_timestamp > ingestion_timestamp"),
        "temperature_range": ~is_in_valid_range("temperature_c"),
        "min_above_max": expr("temp_min_c > temp_max_c"),
        "humidity_range": ~is_in_valid_range("humidity_pct"),
        "clouds_range": ~is_in_valid_range("clouds_pct"),
        "pressure_range": ~is_in_valid_range("pressure_hpa"),
        "negative_wind": expr("wind_speed_ms < 0"),
    }


def find_failures(raw: DataFrame, city_geo: DataFrame) -> DataFrame:
    """Return an (id, check_name) row for every check that an observation fails.

    The first pass finds duplicate readings, and the second evaluates all checks at once.
    """
    # Wrap the join key in a struct so that null timestamps compare equal.
    reading_key = struct(*READING_GROUP_KEY).alias("reading")
    duplicates_df = (
        raw.groupBy(*READING_GROUP_KEY)
        .agg(
            F.max(struct(*ARRIVAL_ORDER))["id"].alias("winner"),
            count("*").alias("pulls"),
        )
        .filter("pulls > 1")
        .select(reading_key, "winner")
    )
    row_failures = array(
        *(when(condition, name) for name, condition in row_checks().items())
    )
    df = raw.select(
        "id",
        reading_key,
        lower("city_name").alias("city_key"),
        array_compact(row_failures).alias("own"),
    )
    known_cities_df = city_geo.select("city_key", lit(True).alias("is_known"))
    joined_df = join_lookup(df, duplicates_df, ["reading"], split_by=["id"], how="left")
    joined_df = join_lookup(
        joined_df, known_cities_df, ["city_key"], split_by=["id"], how="left", like=df
    )
    lookup_failures = array(
        when(F.col("id") != F.col("winner"), REPEATED_READING),
        when(isnull("is_known"), UNKNOWN_CITY),
    )
    return joined_df.select(
        "id", explode(concat("own", lookup_failures)).alias("check_name")
    ).dropna()


def run_checks(raw: DataFrame, city_geo: DataFrame, folder: Folder) -> DataFrame:
    """Write the failing ids to `folder` and return one row per check, including passing checks."""
    failures_table = SnapshotTable(folder, FAILURE_SCHEMA)
    failures_table.replace(find_failures(raw, city_geo))
    check_names = lit([*row_checks(), REPEATED_READING, UNKNOWN_CITY])
    all_checks_df = raw.sparkSession.tvf.explode(check_names).toDF("check_name")
    return (
        failures_table.read()
        .unionByName(all_checks_df, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            lit(raw.count()).cast("bigint").alias("checked_rows"),
            count("id").alias("failed_rows"),
            (count("id") == 0).alias("passed"),
        )
    )


def check_mart(
    mart_df: DataFrame, key_cols: Sequence[str], city_geo: DataFrame
) -> DataFrame:
    """Report duplicate keys, nulls and unknown cities in the same format as `run_checks`."""
    has_nulls = reduce(or_, map(isnull, mart_df.columns))
    city_counts_df = (
        mart_df.groupBy(lower("city_name").alias("city_key"))
        .agg(count("*").alias("rows"), count_if(has_nulls).alias("incomplete"))
        .join(
            city_geo.select("city_key", lit(True).alias("is_known")), "city_key", "left"
        )
        .selectExpr("rows", "incomplete", "if(is_known, 0, rows) as unknown")
    )
    key_count_df = mart_df.select(*key_cols).distinct().agg(count("*").alias("keys"))
    counts_df = city_counts_df.unionByName(key_count_df, allowMissingColumns=True)
    totals_df = counts_df.agg(
        *(zeroifnull(F.sum(col)).alias(col) for col in counts_df.columns)
    )
    stack_args = f"'repeated_key', rows - keys, 'missing_value', incomplete, '{UNKNOWN_CITY}', unknown"
    return totals_df.selectExpr(
        "rows", f"stack(3, {stack_args}) as (check_name, failed)"
    ).selectExpr(
        "check_name",
        "rows as checked_rows",
        "failed as failed_rows",
        "failed = 0 as passed",
    )


def check_layers(
    observations: Mapping[str, DataFrame],
    marts: Mapping[str, DataFrame],
    city_geo: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Return one row per table and check, with `run_passed` set if all checks passed.

    The failing ids of each observation table are written to `quality.<name>_failures`.
    """
    steps = [
        partial(run_checks, df, city_geo, warehouse.folder(f"quality.{name}_failures"))
        for name, df in observations.items()
    ]
    reports = dict(zip(observations, side_by_side(warehouse.spark, steps)))
    reports |= {
        name: check_mart(df, MART_KEYS[name], city_geo) for name, df in marts.items()
    }
    labeled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    run_passed = bool_and("passed").over(Window.partitionBy())
    return reduce(DataFrame.union, labeled_dfs).withColumn("run_passed", run_passed)
