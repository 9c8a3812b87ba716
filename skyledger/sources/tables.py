"""Parquet table abstractions that let a job be interrupted and safely rerun at any point.

All data goes through Spark's own Parquet writer; marker files record which writes committed.
Each table expects one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from skyledger.functions.times import date_of, month_start
from skyledger.operators.newest import last_per_key
from skyledger.sources.files import Folder, PersistentCounter

GRAINS = {"day": date_of, "month": month_start}
DEFAULT_GRAIN = "month"
MAX_ROWS_PER_FILE = 4_000_000
CODEC_SETTING = "spark.sql.parquet.compression.codec"
# A keyed table compacts its change log into the base table once this many batches are pending.
COMPACT_AFTER_BATCHES = 30

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The row count below which a file is small, and the small files allowed per task and per partition.
_SMALL_FILE_ROWS = 20_000
_MAX_SMALL_FILES = 3


def _read(
    spark: SparkSession, schema: StructType, folders: Iterable[Folder]
) -> DataFrame:
    paths = [folder.path for folder in folders]
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    # Recursive lookup disables partition discovery, so subfolder names do not become columns.
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer with the session's codec if set, defaulting to Zstandard for smaller files."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(CODEC_SETTING, "zstd")
    )


class SnapshotTable:
    """A table that is replaced atomically, so readers never see a partial write.

    Writes alternate between blue and green subfolders. The one with the higher version marker is
    current, and the marker is set only after the write, so a failed write leaves the table
    unchanged. A new snapshot may be derived from the current one.
    """

    def __init__(self, folder: Folder, schema: str | StructType | None = None):
        self.folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._sides = (folder / "blue", folder / "green")

    def _current(self) -> tuple[int, Folder | None]:
        versions = [
            (PersistentCounter(slot, "version").get(), slot) for slot in self._sides
        ]
        committed = [entry for entry in versions if entry[0] is not None]
        return max(committed, key=lambda entry: entry[0], default=(-1, None))

    def version(self) -> int:
        """Return the current snapshot's version, or -1 before the first write."""
        return self._current()[0]

    def location(self) -> Folder | None:
        """Return the current snapshot's folder, or None before the first write."""
        return self._current()[1]

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table is empty if it has a declared schema."""
        location = self.location()
        if self._schema:
            return _read(
                self.folder.spark, self._schema, [location] if location else []
            )
        if not location:
            raise FileNotFoundError(f"no finished table in {self.folder.path}")
        return self.folder.spark.read.parquet(location.path)

    def replace(self, rows: DataFrame, version: int | None = None) -> Folder:
        """Write `rows` as a new snapshot with the given or next version, and return its folder."""
        current_version, active_slot = self._current()
        inactive_slot = next(slot for slot in self._sides if slot != active_slot)
        rows = rows.to(self._schema) if self._schema else rows
        _create_writer(rows).mode("overwrite").parquet(inactive_slot.path)
        PersistentCounter(inactive_slot, "version").advance(
            current_version + 1 if version is None else version
        )
        return inactive_slot


class TimePartitionedTable:
    """A table partitioned by the day or month of one column and updated at partition level.

    `grain` applies only to a new table; an existing table infers it from its partition folders.
    """

    def __init__(
        self, folder: Folder, schema: str, time_column: str, grain: str = DEFAULT_GRAIN
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._time_column = time_column
        stored_grains = {
            name.partition("=")[0] for name in folder.names()
        } & GRAINS.keys()
        self.grain = stored_grains.pop() if stored_grains else grain
        self.last_batch = PersistentCounter(folder, "merged_batch")
        self._staged_batch = PersistentCounter(folder, "staged_batch")
        self._staged = folder / "_staging" / "rows"

    def period(self, column: str) -> Column:
        """Return the partition value for a date or timestamp column, as a string."""
        return coalesce(GRAINS[self.grain](column).cast("string"), lit(_NULL_PARTITION))

    def periods_of(self, rows: DataFrame, column: str | None = None) -> set[str]:
        """Collect the distinct partition values of `rows`. The date range bounds the result size."""
        periods_df = rows.select(self.period(column or self._time_column)).distinct()
        return {row[0] for row in periods_df.collect()}

    def is_scattered(self, rows: DataFrame) -> bool:
        """Return whether writing `rows` without rebalancing would create too many small files.

        Time-ordered rows produce about one file per task plus one per table partition.
        """
        periods_df = rows.select(self.period(self._time_column).alias("period"))
        rows_per_file = (
            periods_df.withColumn("task", spark_partition_id())
            .groupBy("task", "period")
            .count()
        )
        baseline_file_count = count_distinct("task") + count_distinct("period")
        small_file_count = count_if(col("count") < _SMALL_FILE_ROWS)
        return rows_per_file.agg(
            small_file_count > _MAX_SMALL_FILES * baseline_file_count
        ).first()[0]

    def periods(self) -> set[str]:
        """Return the values of the existing partitions."""
        return self._periods_in(self.folder)

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        existing_periods = self.periods()
        if periods is None:
            return _read(
                self.folder.spark,
                self.schema,
                [self.folder] if existing_periods else [],
            )
        folders = map(self._partition, sorted(existing_periods.intersection(periods)))
        return _read(self.folder.spark, self.schema, folders)

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append `rows`, leaving existing rows unchanged."""
        self._writer(rows, rebalance).mode("append").parquet(self.folder.path)

    def overwrite(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in `rows`, leaving the others unchanged."""
        writer = self._writer(rows, rebalance).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.folder.path)

    def has_merged(self, batch_id: int) -> bool:
        """Complete any interrupted merge, then return whether the batch has been merged."""
        self._publish_staged()
        return self.last_batch.has_reached(batch_id)

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        periods: set[str] | None = None,
    ) -> None:
        """Overwrite partitions with `merge_fn(existing rows, changes)`, exactly once per batch ID.

        `periods` defaults to the partitions present in `changes`. The result is staged before
        any existing row is replaced, so an interrupted merge resumes from the staged copy
        instead of being reapplied to its own partial output.
        """
        if self.has_merged(batch_id):
            return
        if self.last_batch.get() is None:
            self.overwrite(merge_fn(self.read(()), changes))
            self.last_batch.advance(batch_id)
            return
        periods = self.periods_of(changes) if periods is None else periods
        writer = self._writer(merge_fn(self.read(periods), changes)).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self._staged.path)
        for period in (periods & self.periods()) - self._periods_in(self._staged):
            (self._staged / "_emptied").mark(period)
        self._staged_batch.advance(batch_id)
        self._publish_staged()

    def _publish_staged(self) -> None:
        batch_id = self._staged_batch.get()
        if batch_id is None or self.last_batch.has_reached(batch_id):
            return
        self.overwrite(
            _read(self.folder.spark, self.schema, [self._staged]), rebalance=False
        )
        for period in (self._staged / "_emptied").names():
            self.read(()).write.mode("overwrite").parquet(self._partition(period).path)
        self.last_batch.advance(batch_id)

    def _periods_in(self, folder: Folder) -> set[str]:
        prefix = f"{self.grain}="
        return {
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        }

    def _partition(self, period: str) -> Folder:
        return self.folder / f"{self.grain}={period}"

    def _writer(self, rows: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        rows = rows.to(self.schema).withColumn(
            self.grain, GRAINS[self.grain](self._time_column)
        )
        if rebalance:
            # Coalesce small partitions into one file each and split large ones across tasks.
            rows = rows.hint("rebalance", self.grain)
        return (
            _create_writer(rows)
            .partitionBy(self.grain)
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        )


class BatchLog:
    """An append-only table with one folder per batch; replaying a batch overwrites its folder."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = StructType.fromDDL(schema)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write the rows of one batch."""
        target = self.folder / f"batch={batch_id}"
        _create_writer(rows.to(self._schema)).mode("overwrite").parquet(target.path)

    def batch_numbers(self) -> list[int]:
        """Return the sorted IDs of the batches that have a folder."""
        return sorted(int(name.removeprefix("batch=")) for name in self.folder.names())

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or all batches if none are given."""
        folders = [self.folder / f"batch={batch_id}" for batch_id in batch_ids] or [
            self.folder
        ]
        return _read(self.folder.spark, self._schema, filter(Folder.names, folders))


class KeyedTable:
    """A merge-on-read table with one row per key. Each batch writes only its changed rows, once.

    The first batch populates a base `TimePartitionedTable`. Later batches go to a change log, whose
    latest row per key overrides the base row on read. Partition rewrites are deferred to `compact`
    to amortise their cost over many batches. `last_batch` records the batch that wrote each row.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        time_column: str,
        grain: str = DEFAULT_GRAIN,
    ):
        schema = f"{schema}, last_batch bigint"
        self.settled = TimePartitionedTable(folder, schema, time_column, grain)
        self.log = BatchLog(
            folder / "_changes" / "log", f"{schema}, is_removed boolean"
        )
        self._logged_batch = PersistentCounter(folder, "logged_batch")
        self._keys = keys

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, or None before the first batch."""
        batch_ids = {self.settled.last_batch.get(), self._logged_batch.get()} - {None}
        return max(batch_ids, default=None)

    def has_merged(self, batch_id: int) -> bool:
        """Complete any interrupted compaction, then return whether the batch is committed."""
        return self.settled.has_merged(batch_id) or self._logged_batch.has_reached(
            batch_id
        )

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows. `periods` prunes only the base table, not the change log."""
        base_df = self.settled.read(periods)
        pending_batches = self._waiting()
        return (
            self._updated(base_df, self._newest(pending_batches))
            if pending_batches
            else base_df
        )

    def upsert(
        self, batch_id: int, rows: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `deletes`, exactly once per batch ID.

        The time column's value for a key must never change.
        """
        if self.has_merged(batch_id):
            return
        batch_id_col = lit(batch_id)
        if self.last_batch() is None:
            self.settled.merge(
                batch_id,
                rows.withColumn("last_batch", batch_id_col),
                lambda _, changes: changes,
            )
            return
        rows = rows.withColumn("is_removed", lit(False))
        if deletes is not None:
            rows = rows.unionByName(deletes.withColumn("is_removed", lit(True)))
        self.log.append(batch_id, rows.withColumn("last_batch", batch_id_col))
        self._logged_batch.advance(batch_id)
        if len(self._waiting()) >= COMPACT_AFTER_BATCHES:
            self.compact()

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union `changes` with the current rows for their keys, apply `aggregate_fn` and upsert."""
        if self.has_merged(batch_id):
            return
        if self.last_batch() is not None:
            existing_df = self.read(self.settled.periods_of(changes)).drop("last_batch")
            changes = changes.unionByName(self._by_key(existing_df, changes, "semi"))
        self.upsert(batch_id, aggregate_fn(changes))

    def compact(self) -> None:
        """Merge pending changes into the affected base partitions so that reads can skip the log."""
        if (pending_batches := self._waiting()) and not self.settled.has_merged(
            pending_batches[-1]
        ):
            self.settled.merge(
                pending_batches[-1], self._newest(pending_batches), self._updated
            )

    def _waiting(self) -> list[int]:
        last_compacted = self.settled.last_batch.get()
        last_logged = self._logged_batch.get()
        batch_ids = [] if last_logged is None else self.log.batch_numbers()
        return [
            batch_id
            for batch_id in batch_ids
            if last_compacted < batch_id <= last_logged
        ]

    def _newest(self, batch_ids: list[int]) -> DataFrame:
        rows = self.log.read(*batch_ids)
        return last_per_key(rows, self._keys, ["last_batch"]) if batch_ids[1:] else rows

    def _updated(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = changes.filter("not is_removed").drop("is_removed")
        return self._by_key(base_df, changes, "anti").unionByName(upserts)

    def _by_key(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        # Wrapping the keys in a struct makes the join null-safe.
        join_key = struct(*self._keys)
        return rows.join(
            other_df.select(join_key.alias("_key")).distinct(),
            join_key == col("_key"),
            how,
        )
