"""Runs of consecutive equal values (gaps and islands) in series that may not fit in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from skyledger.operators.slices import SLICE_COLUMN, Slices


def find_runs(
    df: DataFrame,
    slices: Slices,
    time_col: str,
    value_col: str,
    min_run_length: int = 1,
) -> DataFrame:
    """Find each key's maximal runs of equal `value_col`, ordered by `time_col`.

    Returns the keys, `value_col`, first_at, last_at, row_count and next_at (the start of the next
    run). Comparison is null-safe. Runs with fewer than `min_run_length` rows are dropped.

    Runs are first found within each slice. Only the first and last can cross a slice boundary, so
    at most two runs per slice are shuffled together for each key to be merged.
    """
    keys = slices.keys
    segments_df = slices.assign(df).select(
        *keys,
        SLICE_COLUMN,
        value_col,
        col(time_col).alias("first_at"),
        col(time_col).alias("last_at"),
        lit(1).alias("row_count"),
        isnull(lag(time_col).over(slices.window)).alias("opens"),
        lead(time_col).over(slices.window).alias("next_at"),
        _differs_from_previous(value_col, slices.window).alias("starts"),
        time_col,
    )
    slice_runs_df = _merge_runs(
        segments_df, [*keys, SLICE_COLUMN], value_col, slices.window
    )

    is_boundary_run = col("opens") | isnull("next_at")
    slice_runs_df = slice_runs_df.filter(
        is_boundary_run | (col("row_count") >= min_run_length)
    )
    run_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("first_at")
    regrouped_df = slice_runs_df.withColumn(
        SLICE_COLUMN, when(is_boundary_run, -1).otherwise(col(SLICE_COLUMN))
    ).withColumns(
        {
            "starts": ~col("opens") | _differs_from_previous(value_col, run_window),
            "next_at": coalesce("next_at", lead("first_at").over(run_window)),
        }
    )
    runs_df = (
        _merge_runs(regrouped_df, [*keys, SLICE_COLUMN], value_col, run_window)
        if slices.any_split
        else slice_runs_df
    )
    return runs_df.filter(col("row_count") >= min_run_length).drop(
        SLICE_COLUMN, "opens"
    )


def _differs_from_previous(value_col: str, window: WindowSpec) -> Column:
    return ~col(value_col).eqNullSafe(lag(value_col).over(window))


def _merge_runs(
    segments_df: DataFrame, group_cols: list[str], value_col: str, window: WindowSpec
) -> DataFrame:
    return (
        segments_df.withColumn("run_no", count_if("starts").over(window))
        .groupBy(*group_cols, "run_no", value_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            bool_or("opens").alias("opens"),
            max_by("next_at", "first_at").alias("next_at"),
        )
        .drop("run_no")
    )
