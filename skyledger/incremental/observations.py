"""Deduplicated observations and the latest observation per city, maintained with upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skyledger.marts.current import LATEST_COLUMNS
from skyledger.observations import (
    ARRIVAL_ORDER,
    DEDUPLICATED_SCHEMA,
    READING_GROUP_KEY,
    latest_per_city,
    with_weather_date,
)
from skyledger.operators.newest import last_per_key
from skyledger.schemas import raw_schema
from skyledger.sources.files import Folder
from skyledger.sources.tables import DEFAULT_GRAIN, KeyedTable, SnapshotTable


def _with_merge_action(df: DataFrame, batch_no: int | None) -> DataFrame:
    """Replace the batch number columns with each row's `merge_action` for the given batch."""
    action = (
        when(col("first_batch") == batch_no, "inserted")
        .when(col("last_batch") == batch_no, "updated")
        .otherwise("kept")
    )
    return df.withColumn("merge_action", action).drop("first_batch", "last_batch")


class DeduplicatedObservations:
    """The last ingested record per reading. Each batch writes only the readings it contains."""

    def __init__(self, folder: Folder, grain: str = DEFAULT_GRAIN):
        schema = f"{DEDUPLICATED_SCHEMA}, first_batch bigint"
        self.table = KeyedTable(
            folder, schema, READING_GROUP_KEY, "weather_date", grain
        )

    def apply(self, batch_no: int, batch_df: DataFrame) -> None:
        """Upsert the batch, keeping the most recently ingested record for each reading."""
        updates_df = with_weather_date(batch_df).withColumn(
            "first_batch", lit(batch_no)
        )
        self.table.merge(batch_no, updates_df, self._last_pulls)

    def read(self) -> DataFrame:
        """Return all rows; `merge_action` marks those the last batch inserted or re-ingested."""
        return _with_merge_action(self.table.read(), self.table.last_batch())

    @staticmethod
    def _last_pulls(df: DataFrame) -> DataFrame:
        first_seen = F.min("first_batch").alias("first_seen")
        deduplicated_df = last_per_key(df, READING_GROUP_KEY, ARRIVAL_ORDER, first_seen)
        return deduplicated_df.withColumn("first_batch", col("first_seen"))


class LatestObservations:
    """The latest observation per city. Late-arriving rows never overwrite newer ones."""

    def __init__(self, folder: Folder):
        schema = raw_schema(*LATEST_COLUMNS, *ARRIVAL_ORDER)
        self.table = SnapshotTable(
            folder, f"{schema}, first_batch bigint, last_batch bigint"
        )

    def apply(self, batch_no: int, batch_df: DataFrame) -> None:
        """Upsert the latest observation for each city without reading the history."""
        if self.table.version() >= batch_no:
            return
        audit_cols = {"first_batch": lit(batch_no), "last_batch": lit(batch_no)}
        updates_df = batch_df.select(*LATEST_COLUMNS, *ARRIVAL_ORDER).withColumns(
            audit_cols
        )
        first_seen = F.min("first_batch").alias("first_seen")
        latest_df = latest_per_city(
            self.table.read().unionByName(updates_df), first_seen
        )
        self.table.replace(
            latest_df.withColumn("first_batch", col("first_seen")), batch_no
        )

    def read(self) -> DataFrame:
        """Return all rows; `merge_action` marks those the last batch inserted or updated."""
        return _with_merge_action(
            self.table.read().drop(*ARRIVAL_ORDER), self.table.version()
        )
