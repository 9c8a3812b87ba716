"""Partial aggregates (count, sum, min and max) that can be merged across groups and batches.

Means cannot be merged, but their sums and counts can. One definition therefore supports full
rebuilds, day-to-city rollups, and incremental merges of a new batch into an existing table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions.means import rounded_ratio
from skyledger.schemas import MEASURE_TYPE, SUM_OF_SQUARES_TYPE, TOTAL_TYPE


class _TotalSpec(NamedTuple):
    name: str
    data_type: str
    from_rows: str
    merged_by: str


@dataclass(frozen=True)
class Totals:
    """The partial aggregates to compute per column, in addition to `row_count`. Nulls are ignored.

    Attributes:
        means: Columns that produce `<column>_sum` and `<column>_count`, used by `mean_of`.
        squares: Columns that produce `<column>_squares`, the sum of squares.
        lows: Columns that produce `<column>_min`.
        highs: Columns that produce `<column>_max`.
    """

    means: Sequence[str] = ()
    squares: Sequence[str] = ()
    lows: Sequence[str] = ()
    highs: Sequence[str] = ()

    def _each(self) -> Iterator[_TotalSpec]:
        yield _TotalSpec("row_count", "bigint", "count(*)", "sum")
        for column in self.means:
            yield _TotalSpec(f"{column}_sum", TOTAL_TYPE, f"sum({column})", "sum")
            yield _TotalSpec(f"{column}_count", "bigint", f"count({column})", "sum")
        for column in self.squares:
            yield _TotalSpec(
                f"{column}_squares",
                SUM_OF_SQUARES_TYPE,
                f"sum({column} * {column})",
                "sum",
            )
        for column in self.lows:
            yield _TotalSpec(f"{column}_min", MEASURE_TYPE, f"min({column})", "min")
        for column in self.highs:
            yield _TotalSpec(f"{column}_max", MEASURE_TYPE, f"max({column})", "max")

    @property
    def schema(self) -> str:
        """The DDL schema of the aggregate columns, excluding keys."""
        return ", ".join(f"{spec.name} {spec.data_type}" for spec in self._each())

    @property
    def sources(self) -> list[str]:
        """The distinct input columns that the aggregates read."""
        return list(
            dict.fromkeys([*self.means, *self.squares, *self.lows, *self.highs])
        )

    def of(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Compute the partial aggregates of `df`, one row per key."""
        agg_exprs = (
            f"cast({spec.from_rows} as {spec.data_type}) as {spec.name}"
            for spec in self._each()
        )
        return df.groupBy(*keys).agg(*map(expr, agg_exprs))

    def merge(
        self, totals_df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Merge partial aggregates into one row per key, computing any additional `aggregates`."""
        merge_exprs = (
            f"{spec.merged_by}({spec.name}) as {spec.name}" for spec in self._each()
        )
        return totals_df.groupBy(*keys).agg(*map(expr, merge_exprs), *aggregates)


def mean_of(column: str) -> Column:
    """Compute the exact mean from its sum and count, rounded half away from zero to two places."""
    return rounded_ratio(col(f"{column}_sum"), col(f"{column}_count"))
