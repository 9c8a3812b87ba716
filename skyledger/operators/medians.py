"""Exact medians of high-cardinality columns, for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, when

from skyledger.operators.slices import Slices, sum_after, sum_before


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **aggregates: tuple[Callable, Column | str]
) -> DataFrame:
    """Return each key's exact `median` as a double, or null if all its values are null.

    Spark's built-in median holds all distinct values of a group in one task's memory. This ranks
    them in slices instead, then averages the values with at most half the rows on either side.
    `aggregates` are (function, column) pairs using sum, min or max, computed in the same pass.
    """
    value_counts_df = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("_times"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()),
    )
    ranked_df = Slices(df, keys, [value_col]).with_running(
        value_counts_df, _below=sum_before("_times"), _above=sum_after("_times")
    )
    is_middle = expr("abs(zeroifnull(_below) - zeroifnull(_above)) <= _times")
    return ranked_df.groupBy(*keys).agg(
        avg(when(is_middle, col(value_col))).cast("double").alias("median"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()),
    )
