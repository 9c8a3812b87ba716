"""Window functions and joins that stay parallel under key skew.

A standard window sends all rows of a key to one task. `Slices` range-partitions each skewed key
into contiguous slices and evaluates the window per slice. Cross-slice state (a few overlapping
rows or a partial aggregate) is computed separately and is bounded by the number of slices. Other
keys are not split, and the standard plan is used if no key is skewed.

Slice boundaries come from a single-pass sample. They only affect how the work is distributed:
every row is processed, and results do not depend on the boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from skyledger.operators.parallelism import task_count
from skyledger.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"
MIN_ROWS_SETTING = "spark.skyledger.minSliceRows"

_DEFAULT_MIN_ROWS = 5_000
# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 20
# Sample this many leading rows per partition, and about as many more each time its size triples.
_SAMPLES_PER_PARTITION = 1000
_MAX_LISTED_KEYS = 100


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all rows of a key that strictly precede, or follow, the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def sum_before(column: Column | str) -> RunningAggregate:
    """Define a running sum of `column` over preceding rows; null if there are none."""
    return RunningAggregate(column, F.sum, _null_safe_add)


def sum_after(column: Column | str) -> RunningAggregate:
    """Define a running sum of `column` over following rows; null if there are none."""
    return RunningAggregate(column, F.sum, _null_safe_add, looks_ahead=True)


def max_before(column: Column | str) -> RunningAggregate:
    """Define a running maximum of `column` over preceding rows; null if there are none."""
    return RunningAggregate(column, F.max, greatest)


def max_after(column: Column | str) -> RunningAggregate:
    """Define a running maximum of `column` over following rows; null if there are none."""
    return RunningAggregate(column, F.max, greatest, looks_ahead=True)


def _weighted_sample(rows: DataFrame) -> DataFrame:
    """Sample `rows` without counting them first. Each sampled row represents `_weight` rows."""
    # The lower 33 bits of the ID hold the row's index within its partition.
    row_index = monotonically_increasing_id() % 2**33
    weight = greatest(row_index / _SAMPLES_PER_PARTITION, lit(1))
    weighted_df = rows.withColumns({"_weight": weight, "_lot": rand(0)})
    return checkpoint(weighted_df.filter("_lot * _weight < 1"))


class Slices:
    """Range boundaries for the skewed keys of `rows`, sorted ascending by `order_by`.

    Keys must not be null. The methods accept any DataFrame with the key and ordering columns, so
    boundaries can be computed from a cheap scan and applied to a more expensive derived DataFrame.
    For window operations, `order_by` must be unique within each key of that DataFrame.
    `min_slice_rows` overrides the session's minimum slice size, for expensive per-row work.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        min_slice_rows: int | None = None,
    ):
        self.keys = list(keys)
        self._order = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        self._position = struct(
            *(column.alias(f"p{i}") for i, column in enumerate(self._order))
        )
        self._cuts = None
        self._most_cuts = 0
        self._may_be_split = lit(True)
        configured_min_rows = rows.sparkSession.conf.get(
            MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)
        )
        self._find_cuts(rows, min_slice_rows or int(configured_min_rows))

    def _find_cuts(self, rows: DataFrame, min_slice_rows: int) -> None:
        """Compute sorted boundaries for each skewed key, up to roughly `_MAX_SLICES` in total."""
        spark = rows.sparkSession
        weight = col("_weight")
        sample_df = _weighted_sample(
            rows.select(*self.keys, self._position.alias("_cut"))
        )
        estimated_rows = sample_df.agg(F.sum(weight)).first()[0] or 0
        if estimated_rows <= min_slice_rows:
            return
        max_slices = min(_SLICES_PER_TASK * task_count(spark), _MAX_SLICES)
        rows_per_slice = max(min_slice_rows, estimated_rows / max_slices)

        subsample_weight = greatest(weight, lit(rows_per_slice / _SAMPLES_PER_SLICE))
        key_window = Window.partitionBy(*self.keys).orderBy("_cut")
        cumulative_weight = F.sum(subsample_weight).over(
            key_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        boundaries_df = (
            sample_df.filter(col("_lot") * subsample_weight < 1)
            .withColumn("_rows", cumulative_weight)
            .filter(
                (col("_rows") >= rows_per_slice)
                & (col("_rows") % rows_per_slice < subsample_weight)
            )
            .groupBy(*self.keys)
            .agg(sort_array(collect_set("_cut")).alias("_cuts"))
        )
        # Collect once so that every plan branch and retried task sees the same boundaries.
        boundaries_table = boundaries_df.toArrow()
        if not boundaries_table.num_rows:
            return
        self._cuts = broadcast(
            spark.createDataFrame(boundaries_table, boundaries_df.schema)
        )
        self._most_cuts = max(map(len, boundaries_table["_cuts"]))
        # Unlike a join, an IN predicate is pushed down to the scan, which can then skip other keys.
        for key in self.keys:
            if (
                pa.types.is_string(boundaries_table[key].type)
                and boundaries_table.num_rows <= _MAX_LISTED_KEYS
            ):
                self._may_be_split &= col(key).isin(boundaries_table[key].to_pylist())

    @property
    def any_split(self) -> bool:
        """Whether any key is large enough to be split."""
        return self._cuts is not None

    @property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by key and slice, for DataFrames returned by `assign`."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self._order)

    def assign(self, rows: DataFrame, split_only: bool = False) -> DataFrame:
        """Add `SLICE_COLUMN`, the index of each row's slice within its key.

        If `split_only` is set and any key is split, rows of unsplit keys are dropped.
        """
        rows = rows.withColumn(SLICE_COLUMN, lit(0))
        if not self.any_split:
            return rows
        rows = rows.filter(self._may_be_split) if split_only else rows
        rows = rows.join(self._cuts, self.keys, "inner" if split_only else "left")
        # A binary search, unrolled so that it runs as generated code.
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = expr(f"{SLICE_COLUMN} + {2**bit}")
            reaches_boundary = (
                try_element_at("_cuts", candidate_slice) <= self._position
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                when(reaches_boundary, candidate_slice).otherwise(col(SLICE_COLUMN)),
            )
        return rows.drop("_cuts")

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted join, replicating each `lookup_df` row for every slice of its key."""
        if not self.any_split:
            return rows.join(lookup_df, self.keys, how)
        slice_indices = expr("explode(sequence(0, coalesce(array_size(_cuts), 0)))")
        replicated_df = lookup_df.join(self._cuts, self.keys, "left").withColumn(
            SLICE_COLUMN, slice_indices
        )
        return (
            self.assign(rows)
            .join(replicated_df.drop("_cuts"), [*self.keys, SLICE_COLUMN], how)
            .drop(SLICE_COLUMN)
        )

    def with_lookback(
        self,
        rows: DataFrame,
        lookback: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns, such as a lag or rolling mean, over `lookback` preceding rows."""
        if not self.any_split:
            return (
                self.assign(rows).withColumns(columns(self.window)).drop(SLICE_COLUMN)
            )
        sliced_df = self.assign(rows).withColumn("_lent", lit(False))
        overlap_df = self._lent_rows(rows, lookback).withColumn("_lent", lit(True))
        windowed_df = sliced_df.unionByName(overlap_df).withColumns(
            columns(self.window)
        )
        return windowed_df.filter("not _lent").drop(SLICE_COLUMN, "_lent")

    def _lent_rows(self, rows: DataFrame, lookback: int) -> DataFrame:
        """Replicate each slice's trailing rows to the later slices whose lookback includes them."""
        descending_window = self.window.orderBy(
            *(column.desc() for column in self._order)
        )
        following_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self._order)
            .rowsBetween(1, lookback)
        )
        return (
            self.assign(rows, split_only=True)
            .withColumn("_from_end", row_number().over(descending_window))
            .filter(col("_from_end") <= lookback)
            .withColumn("_readers", collect_set(SLICE_COLUMN).over(following_window))
            .withColumn(
                SLICE_COLUMN, expr(f"explode(array_remove(_readers, {SLICE_COLUMN}))")
            )
            .drop("_from_end", "_readers")
        )

    def with_running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over all preceding, or all following, rows of the same key."""
        within_slice_aggs = {
            name: _aggregate_excluding_current(
                spec, spec.value, [*self.keys, SLICE_COLUMN], self._order
            )
            for name, spec in columns.items()
        }
        windowed_df = self.assign(rows).withColumns(within_slice_aggs)
        if not self.any_split:
            return windowed_df.drop(SLICE_COLUMN)

        slice_totals_df = (
            self.assign(rows, split_only=True)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in columns.items()
                )
            )
        )
        cross_slice_aggs = [
            _aggregate_excluding_current(
                spec, name, self.keys, [col(SLICE_COLUMN)]
            ).alias(name)
            for name, spec in columns.items()
        ]
        # Safe to broadcast: one row per slice of a split key, regardless of row and key counts.
        cross_slice_df = broadcast(
            slice_totals_df.select(
                *self.keys, SLICE_COLUMN, struct(*cross_slice_aggs).alias("_others")
            )
        )
        combined_aggs = {
            name: spec.combine(col(name), col(f"_others.{name}"))
            for name, spec in columns.items()
        }
        joined_df = windowed_df.join(cross_slice_df, [*self.keys, SLICE_COLUMN], "left")
        return joined_df.withColumns(combined_aggs).drop(SLICE_COLUMN, "_others")


def _aggregate_excluding_current(
    spec: RunningAggregate,
    value_col: Column | str,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> Column:
    # Spark evaluates UNBOUNDED PRECEDING frames incrementally, but recomputes UNBOUNDED FOLLOWING
    # frames for every row. Reverse the sort order to aggregate following rows efficiently.
    order_by = [column.desc() for column in order_by] if spec.looks_ahead else order_by
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spec.aggregate(value_col).over(window)
