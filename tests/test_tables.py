"""Test that tables stay consistent after failed writes and apply each batch exactly once."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from skyledger.schemas import RAW_OBSERVATIONS
from skyledger.settings import MissingSettingError
from skyledger.sources import scratch, tables
from skyledger.sources.files import PersistentCounter
from skyledger.sources.tables import (
    BatchLog,
    KeyedTable,
    TimePartitionedTable,
    SnapshotTable,
)
from skyledger.sources.warehouse import Schemas, Warehouse
from tests.building import time_at, make_input_df, make_observation
from tests.comparing import collect_by_key
from tests.failing import PowerCut, inject_failure


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@pytest.fixture
def periods(spark, folder) -> TimePartitionedTable:
    table = TimePartitionedTable(folder, RAW_OBSERVATIONS, "api_timestamp", "day")
    rows = [
        make_observation("Alda", time_at(0), id=1),
        make_observation("Alda", time_at(1), id=2),
        make_observation("Alda", None, id=3),
    ]
    table.merge(0, make_input_df(spark, rows), DataFrame.union)
    return table


def test_persistent_counter_is_monotonic(folder):
    counter = PersistentCounter(folder, "batch")
    assert counter.get() is None
    for value in (-3, 12, 5):
        counter.advance(value)
    assert PersistentCounter(folder, "batch").get() == 12


def test_failed_replace_leaves_table_unchanged(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 as id"))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('on purpose')) as id")
        )
    assert ids(SnapshotTable(folder).read()) == [10, 11]


def test_unwritten_table_is_empty_with_schema_and_raises_without(folder):
    assert ids(SnapshotTable(folder, "id bigint").read()) == []
    with pytest.raises(FileNotFoundError):
        SnapshotTable(folder).read()


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, periods):
    untouched_files = list_parquet_files(f"{periods.folder.path}/day=2024-03-01")
    batch = make_input_df(
        spark,
        [
            make_observation("Alda", time_at(1), id=4),
            make_observation("Alda", None, id=5),
        ],
    )
    for _ in range(2):
        periods.merge(1, batch, DataFrame.union)
    assert ids(periods.read()) == [1, 2, 3, 4, 5]
    assert untouched_files and untouched_files < list_parquet_files(periods.folder.path)


@pytest.mark.parametrize("after_the_work", [False, True])
def test_merge_is_applied_exactly_once_after_publish_failure(
    spark, periods, after_the_work
):
    batch = make_input_df(spark, [make_observation("Alda", time_at(1), id=4)])
    with inject_failure(periods, "overwrite", after_the_work), pytest.raises(PowerCut):
        periods.merge(1, batch, DataFrame.union)
    reopened_table = TimePartitionedTable(
        periods.folder, RAW_OBSERVATIONS, "api_timestamp"
    )
    reopened_table.merge(1, batch, DataFrame.union)
    assert ids(reopened_table.read()) == [1, 2, 3, 4]


def test_merge_can_empty_a_partition(spark, periods):
    moved_df = make_input_df(spark, [make_observation("Alda", time_at(5), id=1)])
    periods.merge(
        1, moved_df, lambda existing_df, changes_df: changes_df, {"2024-03-01"}
    )
    assert ids(periods.read(["2024-03-01"])) == []
    assert ids(periods.read()) == [1, 2, 3]


def test_existing_table_keeps_its_partition_grain(periods):
    assert (
        TimePartitionedTable(
            periods.folder, RAW_OBSERVATIONS, "api_timestamp", "month"
        ).grain
        == "day"
    )


@pytest.fixture
def keyed(spark, folder) -> KeyedTable:
    table = KeyedTable(folder, RAW_OBSERVATIONS, ["api_timestamp"], "api_timestamp")
    table.upsert(
        0,
        make_input_df(
            spark,
            [
                make_observation("Alda", timestamp, 0)
                for timestamp in (time_at(0), time_at(40), None)
            ],
        ),
    )
    table.upsert(
        1,
        make_input_df(
            spark,
            [
                make_observation("Alda", None, 1),
                make_observation("Alda", time_at(80), 1),
            ],
        ),
    )
    table.upsert(
        3,
        make_input_df(spark, [make_observation("Alda", None, 3)]),
        make_input_df(spark, [make_observation("Alda", time_at(40))]),
    )
    return table


def collect_temperatures(df: DataFrame) -> dict:
    assert df.count() == df.select("api_timestamp").distinct().count()
    return collect_by_key(df, "api_timestamp", "temperature_c")


def test_compaction_preserves_rows_and_skips_unaffected_partitions(keyed, folder):
    untouched_files = list_parquet_files(f"{folder.path}/month=2024-03-01")
    assert collect_temperatures(keyed.read()) == {
        time_at(0): 0,
        time_at(80): 1,
        None: 3,
    }
    keyed.compact()
    assert collect_temperatures(keyed.settled.read()) == {
        time_at(0): 0,
        time_at(80): 1,
        None: 3,
    }
    assert untouched_files and untouched_files < list_parquet_files(folder.path)


@pytest.mark.parametrize("part, step", [("log", "append"), ("settled", "overwrite")])
def test_upsert_is_applied_exactly_once_after_log_or_compaction_failure(
    spark, keyed, monkeypatch, part, step
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 3)
    batch = make_input_df(spark, [make_observation("Alda", time_at(0), 4)])
    with inject_failure(getattr(keyed, part), step, after_the_work=True), pytest.raises(
        PowerCut
    ):
        keyed.upsert(4, batch)
    keyed.upsert(4, batch)
    assert collect_temperatures(keyed.settled.read()) == {
        time_at(0): 4,
        time_at(80): 1,
        None: 3,
    }


def test_replayed_batch_overwrites_its_own_log_entries(spark, folder):
    log = BatchLog(folder, "id bigint")
    for batch_no in (0, 1, 1):
        log.append(batch_no, spark.range(batch_no, batch_no + 1))
    assert ids(log.read()) == [0, 1]


def test_catalog_is_updated_on_replace_and_can_be_rebuilt(spark, warehouse):
    for row_count in (1, 2):
        warehouse.replace("reports.sizes", spark.range(row_count))
        assert spark.table("reports.sizes").count() == row_count
    spark.sql("drop table reports.sizes")
    Warehouse(warehouse.root, Schemas()).publish_layer("reports")
    assert ids(spark.table("reports.sizes")) == [0, 1]


def test_scratch_space_uses_configured_folder(spark):
    shared_path = scratch.shared_folder(spark).path
    assert shared_path == spark.conf.get(scratch.CHECKPOINT_SETTING, shared_path)
    assert scratch.new_folder(spark, "a").path != scratch.new_folder(spark, "a").path


def test_only_tables_created_in_temporary_context_are_deleted(spark):
    def list_input_files(df: DataFrame) -> list[Path]:
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    retained_files = list_input_files(scratch.stored(spark.range(1), "kept"))
    with scratch.temporary_folders():
        temp_files = list_input_files(scratch.stored(spark.range(1), "dropped"))
    assert {file.exists() for file in retained_files} == {True}
    assert {file.exists() for file in temp_files} == {False}


def test_cluster_requires_shared_folder_setting(cluster):
    with pytest.raises(MissingSettingError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(cluster)


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_codec_is_configured(
    spark, folder, configure, chosen, codec
):
    if chosen:
        configure("spark.sql.parquet.compression.codec", chosen)
    df = make_input_df(spark, [make_observation("Alda", time_at())]).coalesce(1)
    SnapshotTable(folder / "snapshot").replace(df)
    TimePartitionedTable(folder / "periods", RAW_OBSERVATIONS, "api_timestamp").append(
        df
    )
    BatchLog(folder / "log", RAW_OBSERVATIONS).append(0, df)
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in list_parquet_files(folder.path)
    ]
    assert [row_group.column(0).compression for row_group in row_groups] == [codec] * 3
