from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest
from pyspark.sql.functions import col

from skyledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, add_conflicting_columns

ROWS_SCHEMA = "id int, grp int, bytes bigint"


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, num_shards)


def collect_shard_assignments(spark, rows, num_shards, **options):
    columns = col("bytes"), col("grp"), col("id")
    return assign_shards(
        table(spark, rows, ROWS_SCHEMA), num_shards, *columns, **options
    ).collect()


def compute_shard_loads(rows) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.bytes
    return totals


@pytest.mark.parametrize("shards, fan_out", [(1, 1024), (7, 4), (16, 1024)])
def test_contiguous_assignment_minimizes_largest_shard(spark, shards, fan_out):
    random = Random(shards)
    rows = [
        (n, random.randrange(150), int(random.lognormvariate(5, 1)) + 1)
        for n in range(400)
    ]
    result = collect_shard_assignments(spark, rows, shards, fan_out=fan_out)

    group_sizes = defaultdict(int)
    for _, group, size in rows:
        group_sizes[group] += size
    sizes = [group_sizes[group] for group in sorted(group_sizes)]
    assert max(compute_shard_loads(result).values()) == min_shard_capacity(
        sizes, shards
    )
    assert len({(row.grp, row.shard) for row in result}) == len(group_sizes)
    sorted_rows = sorted(result, key=lambda row: (row.grp, row.id))
    counts = Counter(row.shard for row in result)
    expected_slots = [
        (shard, slot) for shard in range(shards) for slot in range(counts[shard])
    ]
    assert [(row.shard, row.slot) for row in sorted_rows] == expected_slots


def test_skewed_group_gets_own_shard_and_other_shards_stay_balanced(spark):
    rows = [(n, n, 10) for n in range(400)] + [(1000 + n, 200, 10) for n in range(199)]
    assert sorted(
        compute_shard_loads(collect_shard_assignments(spark, rows, 5)).values()
    ) == [990, 1000, 1000, 1000, 2000]


def test_no_empty_shards_when_groups_outnumber_shards(spark):
    assert set(
        compute_shard_loads(
            collect_shard_assignments(spark, [(n, n, 5) for n in range(9)], 8)
        )
    ) == set(range(8))


def test_null_and_duplicate_rows_get_unique_slots(spark):
    rows = [(None, None, None), (None, None, None), (1, 1, 0), (1, 1, 0), (2, 2, 7)]
    assignments = sorted(
        (row.shard, row.slot) for row in collect_shard_assignments(spark, rows, 16)
    )
    assert assignments == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
    assert collect_shard_assignments(spark, [], 16) == []


def test_write_shards_preserves_all_documents_and_extra_columns(spark, folder):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(Random(1), 50_000)]
    write_shards(
        add_conflicting_columns(table(spark, enumerate(texts)), "shard", "slot"),
        folder.path,
        4,
    )
    written_rows = spark.read.parquet(folder.path).orderBy("doc_id").collect()
    assert [row.text for row in written_rows] == texts
    assert len({(row.text, row.shard) for row in written_rows}) == len(set(texts))
    assert {row.shard for row in written_rows} == {0, 1, 2, 3}
    assert {(row["size"], row["a.b"]) for row in written_rows} == {("extra", "extra")}
