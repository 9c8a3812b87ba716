"""Incremental sessionisation of observations into rain episodes, supporting out-of-order rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, lower

from skyledger.functions.times import HOUR, floor_to, from_micros, to_micros
from skyledger.functions.weather import rain_flag
from skyledger.observations import CITY_KEY, filter_dated
from skyledger.schemas import MEASURE_TYPE, TIMESTAMP_TYPE
from skyledger.sources.files import Folder
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import DEFAULT_GRAIN, KeyedTable

# Rainy observations at most this far apart belong to the same episode.
MAX_EPISODE_GAP = 7 * HOUR

_SCHEMA = (
    f"city_name string, first_at {TIMESTAMP_TYPE}, last_at {TIMESTAMP_TYPE}, row_count bigint, "
    f"peak_wind_ms {MEASURE_TYPE}, had_thunder boolean"
)
_EPISODE_KEY = ["city_name", "first_at", "last_at"]


def _aggregate_rain_intervals(batch_df: DataFrame) -> DataFrame:
    """Aggregate rainy rows by city and time bucket. A bucket is too short to hold two episodes."""
    return (
        filter_dated(batch_df)
        .filter(rain_flag() == 1)
        .groupBy(
            *CITY_KEY,
            floor_to(to_micros("api_timestamp"), MAX_EPISODE_GAP).alias("span"),
        )
        .agg(
            F.min("api_timestamp").alias("first_at"),
            F.max("api_timestamp").alias("last_at"),
            count("*").alias("row_count"),
            F.max("wind_speed_ms").alias("peak_wind_ms"),
            bool_or(lower("weather_main") == "thunderstorm").alias("had_thunder"),
        )
        .drop("span")
    )


def _merge_intervals(episodes_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are at most `MAX_EPISODE_GAP` apart.

    Each city has at most two intervals per `MAX_EPISODE_GAP`.
    """
    city_window = Window.partitionBy(*CITY_KEY).orderBy("first_at")
    preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = F.max(to_micros("last_at")).over(preceding_window)
    return (
        episodes_df.unionByName(intervals_df)
        .withColumn(
            "follows_pause", to_micros("first_at") - previous_end > MAX_EPISODE_GAP
        )
        .withColumn("episode", count_if("follows_pause").over(city_window))
        .groupBy(*CITY_KEY, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            F.max("peak_wind_ms").alias("peak_wind_ms"),
            bool_or("had_thunder").alias("had_thunder"),
        )
        .drop("episode")
    )


class RainEpisodes:
    """Rain episodes per city, partitioned by end time.

    Episodes that ended more than `MAX_EPISODE_GAP` before a batch's earliest rainy row cannot
    change, so older partitions are pruned. Only new and changed episodes are written.
    """

    def __init__(self, folder: Folder, grain: str = DEFAULT_GRAIN):
        self.table = KeyedTable(folder, _SCHEMA, _EPISODE_KEY, "last_at", grain)

    def apply(self, batch_no: int, batch_df: DataFrame) -> None:
        """Create, extend and merge episodes from the batch's rainy observations."""
        if self.table.has_merged(batch_no):
            return
        intervals_df = checkpoint(_aggregate_rain_intervals(batch_df))
        base_table = self.table.settled
        cutoff = from_micros(F.min(to_micros("first_at")) - MAX_EPISODE_GAP).alias(
            "start"
        )
        min_period = (
            intervals_df.agg(cutoff).dropna().select(base_table.period("start")).first()
        )
        if not min_period:
            return
        old_df = checkpoint(
            self.table.read(
                period for period in base_table.periods() if period >= min_period[0]
            )
            .join(intervals_df.groupBy(*CITY_KEY).agg(cutoff), list(CITY_KEY))
            .filter("last_at >= start")
            .select(*intervals_df.columns)
        )
        new_df = _merge_intervals(old_df, intervals_df)
        self.table.upsert(
            batch_no, new_df.subtract(old_df), old_df.join(new_df, _EPISODE_KEY, "anti")
        )

    def read(self) -> DataFrame:
        """Return one row per episode."""
        return self.table.read().drop("last_batch")
