"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from skyledger.sources.scratch import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add a 1-based row number as `output_col`.

    Each partition of a distributed sort numbers its own rows. Only each partition's first ID and
    row count are collected to the driver, to compute its offset.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )

    offsets, next_row_number = {}, 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, expr(f"_serial + array({offsets_sql})[_partition]")
    ).drop(*position_cols)
