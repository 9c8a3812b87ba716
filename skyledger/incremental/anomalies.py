"""Incremental anomaly mart, updated as batches change per-city means and standard deviations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skyledger.marts.outliers import is_outside_range, normal_temperature_range
from skyledger.marts.series import SERIES_COLUMNS
from skyledger.observations import CITY_KEY
from skyledger.operators.lookups import join_lookup
from skyledger.operators.totals import Totals
from skyledger.schemas import METRIC_TYPE, raw_schema
from skyledger.sources.files import Folder
from skyledger.sources.tables import BatchLog, SnapshotTable

_TOTALS = Totals(means=("temperature_c",), squares=("temperature_c",))
_RANGE_TYPE = f"struct<low: {METRIC_TYPE}, high: {METRIC_TYPE}>"
_STATISTICS_SCHEMA = f"city_name string, {_TOTALS.schema}, usual {_RANGE_TYPE}, usual_before {_RANGE_TYPE}"


class AnomalyMart:
    """Per-city temperature statistics, the resulting anomalies, and a change log.

    The statistics are exact sums, so updating them only requires the new batch. Historical rows
    are read only to check whether they fall between a city's old and new bounds.
    """

    def __init__(self, folder: Folder):
        schema = raw_schema(*SERIES_COLUMNS)
        self.statistics = SnapshotTable(folder / "statistics", _STATISTICS_SCHEMA)
        self.anomalies = SnapshotTable(folder / "anomalies", schema)
        self.changes = BatchLog(folder / "changes", f"{schema}, change_kind string")

    def apply(
        self, batch_no: int, batch_df: DataFrame, earlier_pulls: DataFrame
    ) -> None:
        """Apply a batch. `earlier_pulls` contains the rows from all previous batches."""
        if self.statistics.version() < batch_no:
            self.statistics.replace(self._statistics_with(batch_df), batch_no)
        if self.anomalies.version() < batch_no:
            self.changes.append(batch_no, self._crossings(batch_df, earlier_pulls))
            changes_df = self.changes.read(batch_no)
            retained_df = self.read().join(
                changes_df.filter("change_kind = 'cleared'"), "id", "left_anti"
            )
            added_df = changes_df.filter("change_kind != 'cleared'").drop("change_kind")
            self.anomalies.replace(retained_df.unionByName(added_df), batch_no)

    def read(self) -> DataFrame:
        """Return the current anomalies."""
        return self.anomalies.read()

    def _statistics_with(self, batch_df: DataFrame) -> DataFrame:
        batch_totals_df = _TOTALS.of(batch_df, CITY_KEY)
        combined_df = self.statistics.read().unionByName(
            batch_totals_df, allowMissingColumns=True
        )
        merged_df = _TOTALS.merge(
            combined_df, CITY_KEY, F.max("usual").alias("usual_before")
        )
        return merged_df.withColumn("usual", normal_temperature_range())

    def _crossings(self, batch_df: DataFrame, earlier_pulls: DataFrame) -> DataFrame:
        combined_df = batch_df.select(
            *SERIES_COLUMNS, lit(True).alias("is_new")
        ).unionByName(earlier_pulls.select(*SERIES_COLUMNS, lit(False).alias("is_new")))
        ranges_df = self.statistics.read().select(*CITY_KEY, "usual", "usual_before")
        is_new = col("is_new")
        is_anomaly = is_outside_range("usual")
        was_anomaly = ~is_new & is_outside_range("usual_before")
        change_kind = (
            when(is_new, "new").when(is_anomaly, "flagged").otherwise("cleared")
        )
        return (
            join_lookup(combined_df, ranges_df, CITY_KEY, split_by=["id"])
            .filter(is_anomaly != was_anomaly)
            .select(*SERIES_COLUMNS, change_kind.alias("change_kind"))
        )
