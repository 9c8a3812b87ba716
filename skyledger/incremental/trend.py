"""Incremental moving averages and temperature changes, recomputed only around new rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    explode_outer,
    floor,
    lit,
    nullif,
    sequence,
    unix_date,
    when,
)

from skyledger.functions.times import weather_date
from skyledger.marts.series import SERIES_COLUMNS, TREND_LOOKBACK, series_figures
from skyledger.observations import CITY_KEY, time_order
from skyledger.operators.lookups import join_lookup
from skyledger.operators.slices import Slices
from skyledger.schemas import METRIC_TYPE, raw_schema
from skyledger.sources.files import Folder
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import DEFAULT_GRAIN, KeyedTable, SnapshotTable

_INPUT_COLUMNS = (*SERIES_COLUMNS, "ingestion_timestamp")
_SERIES_SCHEMA = (
    f"{raw_schema(*_INPUT_COLUMNS)}, temp_7d_avg double, temp_change {METRIC_TYPE}"
)
_WEEKS_SCHEMA = "city_name string, week bigint, size bigint, last_batch bigint"
_CITY_WEEK_KEY = ("city_name", "week")
# Undated rows sort last in a series, so their sentinel week is greater than any real week.
_UNDATED_WEEK = 2**31


def _with_week(df: DataFrame, is_new: bool) -> DataFrame:
    week = coalesce(floor(unix_date(weather_date()) / 7), lit(_UNDATED_WEEK))
    return df.select(*_INPUT_COLUMNS, week.alias("week"), lit(is_new).alias("is_new"))


def _explode_week_dates(weeks: DataFrame) -> DataFrame:
    """Explode each distinct week into one row per `date`; the undated week yields a null."""
    first_day = nullif(col("week"), lit(_UNDATED_WEEK)).cast("int") * 7
    days = explode_outer(sequence(first_day, first_day + 6)).alias("day")
    return (
        weeks.select("week")
        .distinct()
        .select(days)
        .selectExpr("date_from_unix_date(day) date")
    )


def _find_context_weeks(weeks: DataFrame, batch_no: int) -> DataFrame:
    """Return the city weeks containing a batch row or a row within `TREND_LOOKBACK` rows of one."""
    in_batch = col("last_batch") == batch_no
    in_range = in_batch
    for name, order in (("rows_up_to", asc("week")), ("rows_down_to", desc("week"))):
        window = Window.partitionBy(*CITY_KEY).orderBy(order)
        weeks = weeks.withColumn(name, F.sum("size").over(window))
        count_at_batch_week = F.max(when(in_batch, col(name))).over(window)
        in_range = in_range | (
            col(name) - col("size") - count_at_batch_week < TREND_LOOKBACK
        )
    return (
        weeks.withColumn("in_reach", in_range)
        .filter("in_reach")
        .select(*_CITY_WEEK_KEY)
    )


def _recompute_affected_rows(context: DataFrame) -> DataFrame:
    """Return the rows whose trailing seven-row window has a new row, with recomputed metrics."""

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        is_affected = bool_or("is_new").over(window.rowsBetween(-TREND_LOOKBACK, 0))
        return {**series_figures(window), "sees_new_row": is_affected}

    return (
        Slices(context, CITY_KEY, time_order())
        .with_lookback(context, TREND_LOOKBACK, build_metrics)
        .filter("sees_new_row")
        .select(*_INPUT_COLUMNS, "temp_7d_avg", "temp_change")
    )


class TemperatureSeries:
    """The trend and variation marts in one table.

    A new row affects itself and the next six rows, and recomputing them needs the previous six.
    Stored row counts per city and week locate those rows, however sparse the series is. Only
    their periods are read, and only their weeks are sorted and recomputed.
    """

    def __init__(self, folder: Folder, grain: str = DEFAULT_GRAIN):
        self.table = KeyedTable(
            folder / "rows", _SERIES_SCHEMA, ["id"], "api_timestamp", grain
        )
        self.weeks = SnapshotTable(folder / "weeks", _WEEKS_SCHEMA)

    def apply(self, batch_no: int, observations: DataFrame) -> None:
        """Insert the batch's rows and update the stored rows that they affect."""
        if self.table.has_merged(batch_no):
            return
        batch = _with_week(observations, is_new=True)
        self._count_weeks(batch_no, batch)
        if self.table.last_batch() is not None:
            batch = self._with_surroundings(batch_no, batch)
        self.table.upsert(batch_no, _recompute_affected_rows(batch))

    def read(self) -> DataFrame:
        """Return all rows with their metrics, flagging those refreshed by the latest batch."""
        refreshed = (col("last_batch") == self.table.last_batch()).alias("refreshed")
        return self.table.read().select(
            *SERIES_COLUMNS, "temp_7d_avg", "temp_change", refreshed
        )

    def _count_weeks(self, batch_no: int, batch: DataFrame) -> None:
        if self.weeks.version() >= batch_no:
            return
        increments = batch.select(*_CITY_WEEK_KEY).withColumns(
            {"size": lit(1), "last_batch": lit(batch_no)}
        )
        counts = (
            self.weeks.read()
            .unionByName(increments)
            .groupBy(*_CITY_WEEK_KEY)
            .agg(F.sum("size").alias("size"), F.max("last_batch").alias("last_batch"))
        )
        self.weeks.replace(counts, batch_no)

    def _with_surroundings(self, batch_no: int, batch: DataFrame) -> DataFrame:
        weeks = checkpoint(_find_context_weeks(self.weeks.read(), batch_no))
        periods = self.table.settled.periods_of(_explode_week_dates(weeks), "date")
        stored = _with_week(self.table.read(periods), is_new=False)
        context = join_lookup(
            stored, weeks, _CITY_WEEK_KEY, split_by=["id"], how="left_semi"
        )
        return checkpoint(batch.unionByName(context))
