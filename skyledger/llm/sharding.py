"""Size-balanced sharding using minimax contiguous partitioning of ordered groups.

Spark computes the group sizes and their prefix sum. A binary search then finds the smallest shard
capacity at which greedy packing fits every group. The search only needs the prefix sum near the
split points, so it collects a few thousand values at progressively finer spacing, regardless of
the number of groups. Executors run only built-in functions.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    from_json,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
)

from skyledger.llm.frames import unpack_row, materialize, text_key, utf8, pack_row
from skyledger.operators.numbering import with_row_number


class _Boundary(NamedTuple):
    """A boundary between two groups, with the cumulative totals up to that point."""

    size: int
    groups: int
    rows: int


def text_size(text: Column | str) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 for null) plus one separator."""
    return octet_length(utf8(text)).cast("long") + 1


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    fan_out: int = 1024,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive zero-based `slot` within it.

    Minimises the size of the largest shard while keeping rows with the same `group_key` together
    and preserving group order. An oversized group gets its own shard, and the other groups are
    balanced across the rest. Shards are empty only if there are fewer groups than shards.

    Within a group, slots follow `sort_key`; ties and duplicate rows each get their own slot. Null
    is a valid group key, and a `size` that is null or below 1 counts as 1. Empty input returns an
    empty DataFrame. Existing `shard` and `slot` columns are replaced. Each refinement pass collects
    at most `fan_out` prefix sum values per shard.
    """
    if num_shards < 1 or fan_out < 2:
        raise ValueError("shards must be at least 1, and fan_out at least 2")
    size = greatest(size.cast("long"), lit(1))
    keyed = rows.select(
        pack_row(), size.alias("size"), group_key.alias("key"), sort_key.alias("order")
    )
    offsets = [
        split.rows for split in _cuts(_compute_boundaries(keyed), num_shards, fan_out)
    ]

    shard_offsets = _json_literal(offsets, "array<bigint>")
    shard = F.size(F.filter(shard_offsets, lambda offset: offset < col("number"))) - 1
    sharded = with_row_number(keyed, ["key", "order"], "number").withColumn(
        "shard", shard
    )
    slot = col("number") - 1 - shard_offsets[col("shard")]
    return unpack_row(sharded, shard=col("shard"), slot=slot)


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new Parquet `path`, partitioned by `shard` and sorted by `slot`.

    Identical texts share a shard, and ordering by text hash interleaves the sources.
    """
    sharded = assign_shards(
        docs, num_shards, text_size("text"), text_key("text"), col("doc_id")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _json_literal(values: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), data_type)


def _compute_boundaries(keyed: DataFrame) -> DataFrame:
    """Compute the cumulative totals after each group, along with the group's `own_size`."""
    groups = keyed.groupBy("key").agg(
        F.sum("size").alias("size"), lit(1).alias("groups"), F.count("*").alias("rows")
    )
    groups = materialize(
        groups.orderBy("key").withColumn("part", spark_partition_id()), "groups"
    )

    # There is one row per sort partition, so the global window and the broadcast stay small.
    sum_cols = _Boundary._fields
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = groups.groupBy("part").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    partition_offsets = partition_offsets.select(
        "part",
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in sum_cols
        ),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    boundaries = groups.join(broadcast(partition_offsets.fillna(0)), "part").select(
        *(
            (F.sum(name).over(running_window) + col(f"{name}_before")).alias(name)
            for name in sum_cols
        ),
        col("size").alias("own_size"),
    )
    return materialize(boundaries, "boundaries")


def _cuts(boundaries: DataFrame, num_shards: int, fan_out: int) -> list[_Boundary]:
    """Find the start boundary of each shard.

    Intervals whose inner boundaries have not been collected are assumed to be splittable anywhere,
    which gives a lower bound on the capacity. The split points are therefore optimal once they all
    fall on actual group boundaries.
    """
    start = _Boundary(0, 0, 0)
    num_groups = boundaries.count()
    if not num_groups:
        return [start]
    # Only the largest groups can exceed the capacity, and they must not be treated as splittable.
    largest_groups = (
        boundaries.orderBy(desc("own_size"), "groups").limit(num_shards).collect()
    )
    to_fetch = {
        num_groups,
        *(row["groups"] - offset for row in largest_groups for offset in (0, 1)),
    }
    to_fetch.update(
        range(max(num_groups - num_shards, 0), num_groups),
        _evenly_spaced_range(0, num_groups, fan_out),
    )

    sampled = [start]
    while to_fetch:
        sampled = sorted({*sampled, *_collect_boundaries(boundaries, to_fetch)})
        total_size = sampled[-1].size
        capacity = bisect_left(
            range(total_size + 1),
            True,
            1,
            key=lambda candidate: _fill_shards(sampled, candidate, num_shards)[-1]
            == total_size,
        )
        splits, to_fetch = [], set()
        for end in _fill_shards(sampled, capacity, num_shards)[:-1]:
            idx = _find_last_boundary(sampled, end)
            splits.append(sampled[idx])
            if sampled[idx].size < end:
                to_fetch.update(
                    _evenly_spaced_range(
                        sampled[idx].groups, sampled[idx + 1].groups, fan_out
                    )
                )

    # Greedy packing may finish early. Reserving a group for each later shard is still optimal.
    by_group_count = {boundary.groups: boundary for boundary in sampled}
    latest_starts = (
        by_group_count[min(num_groups, max(num_groups - num_shards, 0) + i)]
        for i in range(1, num_shards)
    )
    return [start, *map(min, splits, latest_starts)]


def _evenly_spaced_range(low: int, high: int, count: int) -> range:
    return range(low, high, -((low - high) // count))


def _collect_boundaries(boundaries: DataFrame, indices: set[int]) -> list[_Boundary]:
    join_key = explode(_json_literal(sorted(indices), "array<bigint>")).alias("groups")
    matched = boundaries.join(
        broadcast(boundaries.sparkSession.range(1).select(join_key)), "groups"
    )
    return [_Boundary(*row) for row in matched.select(*_Boundary._fields).collect()]


def _find_last_boundary(boundaries: Sequence[_Boundary], size: int) -> int:
    return bisect_right(boundaries, size, key=lambda boundary: boundary.size) - 1


def _fill_shards(
    boundaries: Sequence[_Boundary], capacity: int, num_shards: int
) -> list[int]:
    """Pack shards greedily and return the cumulative size at the end of each.

    A group that exceeds `capacity` gets its own shard.
    """
    ends = []
    start = 0
    total_size = boundaries[-1].size
    for _ in range(num_shards):
        end = min(start + capacity, total_size)
        if end < total_size:
            idx = _find_last_boundary(boundaries, end)
            lower = boundaries[idx]
            upper = boundaries[idx + 1]
            if upper.groups == lower.groups + 1:
                end = lower.size if lower.size > start else upper.size
        ends.append(end)
        start = end
    return ends
