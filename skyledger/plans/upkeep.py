"""Raw table maintenance: monthly compaction and column backfills from stored payloads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    countDistinct,
    octet_length,
    timestamp_add,
    zeroifnull,
)

from skyledger.functions.payload import member, with_document
from skyledger.functions.times import SECOND, month_start
from skyledger.operators.parallelism import ensure_parallelism
from skyledger.schemas import COORDINATE_TYPE, MEASURE_TYPE, RAW_OBSERVATIONS
from skyledger.sources.files import Folder
from skyledger.sources.tables import TimePartitionedTable

# Columns that can be backfilled from stored payloads, mapped to (JSON path, data type).
BACKFILLED_COLUMNS = {
    "place_id": ("id", "bigint"),
    "payload_lat": ("coord.lat", COORDINATE_TYPE),
    "payload_lon": ("coord.lon", COORDINATE_TYPE),
    "wind_deg": ("wind.deg", "int"),
    "wind_gust_ms": ("wind.gust", MEASURE_TYPE),
    "rain_1h_mm": ("rain.1h", MEASURE_TYPE),
    "visibility_m": ("visibility", "int"),
}


class ArchiveMismatchError(RuntimeError):
    """Raised when the row count of an archived month differs from the source."""


class RawArchive:
    """Raw table archive partitioned by ingestion month, with a few size-limited files per month."""

    def __init__(self, folder: Folder, schema: str = RAW_OBSERVATIONS):
        self.table = TimePartitionedTable(
            folder, schema, "ingestion_timestamp", "month"
        )

    def store(self, raw: DataFrame, month: date | None = None) -> None:
        """Overwrite all monthly partitions in `raw`, or only `month`, and verify the row counts."""
        if month:
            raw = raw.filter(month_start("ingestion_timestamp") == month.replace(day=1))
        expected = self._rows_per_month(raw)
        self.table.overwrite(raw)
        actual = self._rows_per_month(self.table.read(expected))
        mismatched = sorted(
            period for period in expected if actual.get(period) != expected[period]
        )
        if mismatched:
            raise ArchiveMismatchError(
                f"row counts differ from the source in {', '.join(mismatched)}"
            )

    def inventory(self) -> DataFrame:
        """Return the row count, id range, city count and payload bytes of each archived month."""
        return (
            self.table.read()
            .groupBy(month_start("ingestion_timestamp"))
            .agg(
                count("*").alias("row_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                countDistinct("city_name").alias("city_count"),
                F.sum(zeroifnull(octet_length("raw_payload"))).alias("payload_bytes"),
            )
        )

    def _rows_per_month(self, df: DataFrame) -> dict[str, int]:
        return dict(
            df.groupBy(self.table.period("ingestion_timestamp")).count().collect()
        )


def backfill_from_payloads(raw: DataFrame) -> DataFrame:
    """Add `BACKFILLED_COLUMNS` and each reading's local timestamp to the raw table."""
    new_columns = {
        name: member(*field_spec) for name, field_spec in BACKFILLED_COLUMNS.items()
    }
    utc_offset = (member("timezone", "decimal(16,6)") * SECOND).cast("bigint")
    new_columns["local_timestamp"] = timestamp_add(
        "MICROSECOND", utc_offset, "api_timestamp"
    )
    parsed_df = with_document(ensure_parallelism(raw, "id"), "raw_payload")
    return parsed_df.withColumns(new_columns).select(*raw.columns, *new_columns)
