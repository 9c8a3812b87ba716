"""Test the generic operators against brute-force results on skewed data."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from math import asin, cos, radians, sin, sqrt
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, lag, lit
from skyledger.operators.components import connected_components
from skyledger.operators.lookups import BROADCAST_BYTES_SETTING, join_lookup
from skyledger.operators.medians import exact_medians
from skyledger.operators.numbering import with_row_number
from skyledger.operators.runs import find_runs
from skyledger.operators.slices import (
    MIN_ROWS_SETTING,
    SLICE_COLUMN,
    Slices,
    max_after,
    sum_before,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted, get_physical_plan


def _generate_skewed_rows() -> list[tuple]:
    rng = Random(1)
    keys = (
        ["hot"] * 600 + [f"cold {rng.randrange(12)}" for _ in range(200)] + ["single"]
    )
    values = [rng.choice([None, 1, 1, 1, 2, 50]) for _ in keys]
    values[100:400] = [7] * 300
    rows = [(key, time, value) for time, (key, value) in enumerate(zip(keys, values))]
    return rng.sample(rows, len(rows))


SKEWED_ROWS = _generate_skewed_rows()


@pytest.fixture(params=[2, 50, 10_000], ids=["tiny slices", "slices", "unsplit"])
def rows(request, spark, configure):
    configure(MIN_ROWS_SETTING, request.param)
    return make_df(spark, SKEWED_ROWS, "key string, time int, value int")


@pytest.fixture
def slices(rows, configure):
    """Slice with a large cluster's partition count, so the smallest slices are shorter than any lookback."""
    original_partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    configure("spark.sql.shuffle.partitions", 200)
    key_slices = Slices(rows, ["key"], ["time"])
    configure("spark.sql.shuffle.partitions", original_partitions)
    return key_slices


def test_lookback_matches_unsliced_window(rows, slices):
    def build_window_columns(window):
        return {
            "before": lag("value").over(window),
            "recent": collect_list("time").over(window.rowsBetween(-6, 0)),
        }

    expected_df = rows.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(slices.with_lookback(rows, 6, build_window_columns), expected_df)


def test_running_aggregates_match_unsliced_window(rows, slices):
    key_window = Window.partitionBy("key").orderBy("time")
    expected_df = rows.select(
        "*",
        F.sum("value").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.max("value").over(key_window.rowsBetween(1, Window.unboundedFollowing)),
    )
    sliced_df = slices.with_running(
        rows, before=sum_before("value"), after=max_after("value")
    )
    assert_same_rows(sliced_df, expected_df)


@pytest.mark.parametrize("least_rows", [1, 4])
def test_runs_are_merged_across_slices(rows, slices, least_rows):
    expected = []
    for key, series in groupby(sorted(SKEWED_ROWS), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(series, lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][2], run[0][1], run[-1][1], len(run), next_start)
            for run, next_start in zip(runs, next_starts)
            if len(run) >= least_rows
        ]
    assert_same_rows(find_runs(rows, slices, "time", "value", least_rows), expected)


@pytest.mark.parametrize("column", ["time", "value"])
def test_medians_are_exact(rows, column):
    values = defaultdict(list)
    for row in rows.dropna(subset=[column]).collect():
        values[row.key].append(row[column])
    row_counts = Counter(key for key, _, _ in SKEWED_ROWS)
    expected = [
        (k, float(median(values[k])) if values[k] else None, n)
        for k, n in row_counts.items()
    ]
    assert_same_rows(
        exact_medians(rows, ["key"], column, size=(F.sum, lit(1))), expected
    )


def test_only_hot_keys_are_split_into_slices(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) as key", "id as time"
    )
    slice_sizes = (
        Slices(df, ["key"], ["time"])
        .assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) < 60_000 / 8
    assert [
        key
        for key, slice_count in Counter(row.key for row in slice_sizes).items()
        if slice_count > 1
    ] == [-1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [10, 10**6])
def test_lookup_is_broadcast_only_within_size_limit(spark, configure, how, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = make_df(spark, SKEWED_ROWS, "key string, time int, value int")
    lookup_df = make_df(
        spark, [("hot", 1), ("cold 3", 2), ("unused", 3)], "key string, extra int"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], ["time"], how)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (limit == 10)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(spark.range(1000), [desc("id")], "number")
    assert collect_sorted(numbered_df, "id", "number") == list(range(1000, 0, -1))


@pytest.mark.parametrize("edges_per_task", [1000, 100_000])
def test_connected_components_of_long_chain_star_and_cycle(spark, edges_per_task):
    chain = pairwise(Random(4).sample(range(1000, 31_001), 30_001))
    star = [(0, n) for n in range(300)]
    edges_df = make_df(
        spark, [*chain, *star, (-1, -2), (-2, -1), (-9, -9)], "a int, b int"
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df, edges_per_task).collect():
        nodes_by_component[component].add(node)
    expected = [{-1, -2}, set(range(300)), set(range(1000, 31_001))]
    assert nodes_by_component == {min(nodes): nodes for nodes in expected}


def _haversine_km(point_a, point_b) -> float:
    delta_lat = radians(point_a.lat - point_b.lat)
    delta_lon = radians(point_a.lon - point_b.lon)
    lon_term = (
        cos(radians(point_a.lat)) * cos(radians(point_b.lat)) * sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * asin(sqrt(sin(delta_lat / 2) ** 2 + lon_term))
