"""Deduplication by key, using partial aggregation to reduce rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row for each key, sorted ascending by `order_by`. Null keys are included.

    `aggregates` are computed over each key's rows and appended as extra columns.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*non_key_cols), struct(*order_by)).alias("_last")
    aggregated_df = df.groupBy(*keys).agg(last_row, *aggregates)
    columns = [name if name in keys else f"_last.{name}" for name in df.columns]
    return aggregated_df.select(*columns, *aggregated_df.columns[len(keys) + 1 :])
