"""Summaries that merge each batch into stored aggregates without rescanning historical rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from skyledger.functions.times import weather_date
from skyledger.marts.daily import daily_summary
from skyledger.observations import CITY_KEY, CITY_DAY_KEY, filter_dated
from skyledger.operators.totals import Totals, mean_of
from skyledger.schemas import TIMESTAMP_TYPE
from skyledger.sources.files import Folder
from skyledger.sources.tables import DEFAULT_GRAIN, KeyedTable

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"


class DailySummary:
    """The daily summary mart. Each batch updates only the dates it contains, however old."""

    TOTALS = Totals(
        means=("temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms"),
        lows=("temp_min_c",),
        highs=("temp_max_c",),
    )

    def __init__(self, folder: Folder, grain: str = DEFAULT_GRAIN):
        schema = f"city_name string, weather_date date, {self.TOTALS.schema}"
        self.table = KeyedTable(folder, schema, CITY_DAY_KEY, "weather_date", grain)

    def apply(self, batch_no: int, batch_df: DataFrame) -> None:
        """Merge the batch into the stored aggregates for each city and date."""
        batch_totals_df = self.TOTALS.of(batch_df, [*CITY_KEY, weather_date()])
        self.table.merge(
            batch_no, batch_totals_df, partial(self.TOTALS.merge, keys=CITY_DAY_KEY)
        )

    def read(self) -> DataFrame:
        """Return daily city metrics with `row_count` and a `refreshed` flag for the last batch."""
        refreshed = (col("last_batch") == self.table.last_batch()).alias("refreshed")
        return daily_summary(self.table.read(), "row_count", refreshed)


class RollingConditions:
    """Per-city temperature and wind over 24-hour windows sliding every six hours from midnight."""

    KEYS = ("city_name", "window_start", "window_end")
    TOTALS = Totals(means=("temperature_c",), highs=("temperature_c", "wind_speed_ms"))

    def __init__(self, folder: Folder, grain: str = DEFAULT_GRAIN):
        key_schema = f"city_name string, window_start {TIMESTAMP_TYPE}, window_end {TIMESTAMP_TYPE}"
        schema = f"{key_schema}, {self.TOTALS.schema}"
        self.table = KeyedTable(folder, schema, self.KEYS, "window_start", grain)

    def apply(self, batch_no: int, batch_df: DataFrame) -> None:
        """Merge the batch into the stored aggregates. Each row falls into four windows."""
        windowed_df = filter_dated(batch_df).select(
            "*", window("api_timestamp", WINDOW_LENGTH, WINDOW_SLIDE)
        )
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        batch_totals_df = self.TOTALS.of(windowed_df.withColumns(bounds), self.KEYS)
        self.table.merge(
            batch_no, batch_totals_df, partial(self.TOTALS.merge, keys=self.KEYS)
        )

    def read(self) -> DataFrame:
        """Return metrics per city and window (start inclusive, end exclusive)."""
        return self.table.read().select(
            *self.KEYS,
            "row_count",
            mean_of("temperature_c").alias("avg_temperature_c"),
            col("temperature_c_max").alias("peak_temperature_c"),
            col("wind_speed_ms_max").alias("peak_wind_ms"),
        )
