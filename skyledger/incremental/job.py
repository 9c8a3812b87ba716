"""Incremental daily job that applies newly loaded raw rows instead of running a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.incremental.anomalies import AnomalyMart
from skyledger.incremental.observations import (
    DeduplicatedObservations,
    LatestObservations,
)
from skyledger.incremental.summaries import DailySummary
from skyledger.incremental.trend import TemperatureSeries
from skyledger.marts.series import temperature_trend, temperature_variation
from skyledger.plans.ingest import RawLayer
from skyledger.plans.steps import side_by_side
from skyledger.schemas import OBSERVATION_COLUMNS
from skyledger.sources.files import PersistentCounter
from skyledger.sources.scratch import stored


class IncrementalMarts:
    """Incrementally maintains the deduplicated table and most expensive marts from the raw table.

    IDs increase across loads, so a batch is an ID range. Its end ID is recorded before any table
    is modified, so a later run can resume an interrupted batch with exactly the same rows.
    """

    def __init__(self, raw: RawLayer):
        folder = raw.warehouse.folder("incremental")
        grain = raw.observations.grain
        self._raw = raw
        self._batch_ends = folder / "_batch_ends"
        self._finished_end = PersistentCounter(folder, "finished_end")
        self.observations = DeduplicatedObservations(folder / "observations", grain)
        self.latest = LatestObservations(folder / "latest")
        self.summary = DailySummary(folder / "daily_summary", grain)
        self.series = TemperatureSeries(folder / "temperature_series", grain)
        self.anomalies = AnomalyMart(folder / "anomalies")

    def catch_up(self) -> None:
        """Resume the last batch if it was interrupted, then process all rows loaded since."""
        end_ids = sorted(map(int, self._batch_ends.names()))
        if end_ids and not self._finished_end.has_reached(end_ids[-1]):
            self._apply_last(end_ids)
        loaded_id = self._raw.loaded_id.get()
        if loaded_id is not None and loaded_id not in end_ids:
            self._batch_ends.mark(str(loaded_id))
            self._apply_last([*end_ids, loaded_id])

    def compact(self) -> None:
        """Compact all pending batch changes into the tables' partitions to speed up reads."""
        tables = (self.series, self.observations, self.summary)
        side_by_side(
            self._raw.warehouse.spark, [table.table.compact for table in tables]
        )

    def marts(self) -> dict[str, DataFrame]:
        """Return the stored marts, keyed by the names used in a full build."""
        series_df = self.series.read()
        return {
            "anomaly_detection_temp_cities": self.anomalies.read(),
            "daily_temperature_variation": temperature_variation(series_df),
            "temperature_trend": temperature_trend(series_df),
            "weather_daily_summary": self.summary.read().drop("row_count", "refreshed"),
            "weather_latest_by_city": self.latest.read().drop("merge_action"),
        }

    def _apply_last(self, end_ids: list[int]) -> None:
        batch_no = len(end_ids) - 1
        if batch_no:
            batch_df = self._raw.loaded_between(*end_ids[-2:]).select(
                *OBSERVATION_COLUMNS
            )
            batch_df, history_df = stored(batch_df, "batch"), self._raw.loaded_between(
                None, end_ids[-2]
            )
        else:
            batch_df = self._raw.loaded_between(None, end_ids[0])
            history_df = batch_df.limit(0)
        steps = [
            partial(table.apply, batch_no, batch_df)
            for table in (self.series, self.observations, self.summary, self.latest)
        ]
        anomaly_step = partial(self.anomalies.apply, batch_no, batch_df, history_df)
        side_by_side(batch_df.sparkSession, [anomaly_step, *steps])
        self._finished_end.advance(end_ids[-1])
