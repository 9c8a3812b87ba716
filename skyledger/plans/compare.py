"""Reconciliation of the marts in two warehouses, e.g. before promoting a candidate build."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from skyledger.plans.marts import MART_KEYS
from skyledger.sources.warehouse import Warehouse

# Absolute tolerance for comparing doubles.
TOLERANCE = 1e-6


def compare_marts(warehouses: Mapping[str, Warehouse]) -> DataFrame:
    """Report total, unmatched and differing row counts for each mart in two named warehouses.

    Rows are matched on the mart's key. The marts are read by their catalog names.
    """
    reports = []
    for mart, key in MART_KEYS.items():
        tables = (
            warehouse.spark.table(warehouse.catalog_name(f"marts.{mart}"))
            for warehouse in warehouses.values()
        )
        report_rows = (
            struct(
                lit(name).alias("warehouse"),
                lit(mart).alias("mart"),
                lit(warehouse.schemas.of("marts")).alias("schema_name"),
                col(side).alias("row_count"),
                (col(side) - col("partners")).alias("unmatched_rows"),
                col("differing").alias("differing_rows"),
            )
            for side, (name, warehouse) in zip(
                ("left", "right"), warehouses.items(), strict=True
            )
        )
        reports.append(_count_matches(key, *tables).select(inline(array(*report_rows))))
    return reduce(DataFrame.union, reports)


def _count_matches(
    key: Sequence[str], left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    """Count rows per side, key matches (`partners`) and matches with unequal values (`differing`)."""

    def values_match(column: str, data_type: str) -> Column:
        left_value = col("left")[column]
        right_value = col("right")[column]
        is_close = (
            F.abs(left_value - right_value) <= TOLERANCE
            if data_type == "double"
            else lit(None)
        )
        return coalesce(is_close, left_value.eqNullSafe(right_value))

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(struct(*key).alias("key"), struct("*").alias(side))

    is_matched = isnotnull("left") & isnotnull("right")
    all_values_match = reduce(and_, (values_match(*field) for field in left_df.dtypes))
    return (
        prepare_join_side(left_df, "left")
        .join(prepare_join_side(right_df, "right"), "key", "full")
        .agg(
            count("left").alias("left"),
            count("right").alias("right"),
            count_if(is_matched).alias("partners"),
            count_if(is_matched & ~all_values_match).alias("differing"),
        )
    )
