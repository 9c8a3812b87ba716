"""Jobs that compare each pull with what arrived before it for the same city.

Batches must come in order of ingestion_timestamp and id. What a city's past amounts to is stored
after each batch, and enters the next one as extra rows that sort before all of its pulls.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    struct,
    unix_date,
)

from skyledger.functions.moments import Moments
from skyledger.functions.times import to_micros, weather_date
from skyledger.functions.weather import NORMAL, risk_level, risk_type
from skyledger.marts.outliers import ANOMALY_SIGMAS
from skyledger.marts.series import SERIES_COLUMNS
from skyledger.observations import ARRIVAL_ORDER, CITY_KEY, CITY_DAY_KEY, filter_dated
from skyledger.operators.slices import RunningAggregate, Slices, max_before, sum_before
from skyledger.plans.steps import side_by_side
from skyledger.schemas import MEASURE_TYPE, SUM_OF_SQUARES_TYPE, TOTAL_TYPE, raw_schema
from skyledger.sources.files import Folder
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import BatchLog, SnapshotTable

# A running anomaly needs at least this many earlier temperatures to be judged against.
MIN_PRIOR_VALUES = 30
# A date closes when its city reports a date at least this many days later.
ALLOWED_LATENESS_DAYS = 2


def _add_running_aggregates(rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
    return Slices(rows, CITY_KEY, ARRIVAL_ORDER).with_running(rows, **columns)


class OutOfOrderBatchError(ValueError):
    """A batch holds a pull that arrived no later than one of an earlier batch."""


class _ArrivalOrderJob(ABC):
    """Logs a batch's findings first and stores the new state last, so a replay is harmless."""

    def __init__(self, folder: Folder, state_schema: str):
        self.state = SnapshotTable(folder / "state", state_schema)
        self._last_arrival = SnapshotTable(
            folder / "last_arrival", raw_schema(*ARRIVAL_ORDER)
        )

    def apply(self, batch_no: int, pulls: DataFrame) -> None:
        """Take in the next batch, unless the state already includes it.

        Raises `OutOfOrder`, before anything is written, if the batch does not follow the last.
        """
        if self._last_arrival.version() < batch_no:
            self._last_arrival.replace(
                self._checked_last_arrival(batch_no, pulls), batch_no
            )
        if self.state.version() < batch_no:
            self.state.replace(
                self._advance(batch_no, self.state.read(), pulls), batch_no
            )

    def _checked_last_arrival(self, batch_no: int, pulls: DataFrame) -> DataFrame:
        arrivals = pulls.select(*ARRIVAL_ORDER)
        before = self._last_arrival.read()
        last = before.first()
        first = last and arrivals.orderBy(*ARRIVAL_ORDER).first()
        if first and first <= last:
            raise OutOfOrderBatchError(
                f"batch {batch_no} holds id {first.id}, loaded {first.ingestion_timestamp}, but id "
                f"{last.id}, loaded {last.ingestion_timestamp}, has been processed already"
            )
        return arrivals.union(before).orderBy(*map(desc, ARRIVAL_ORDER)).limit(1)

    @abstractmethod
    def _advance(self, batch_no: int, state: DataFrame, pulls: DataFrame) -> DataFrame:
        """Write the batch's findings and return the state after it."""


class RiskAlertsJob(_ArrivalOrderJob):
    """An alert whenever a city's risk begins, changes or ends.

    Only a fresh pull counts: one taken later than all that arrived before it. The state is each
    city's last fresh pull.
    """

    COLUMNS = (*SERIES_COLUMNS, "wind_speed_ms", "ingestion_timestamp")

    def __init__(self, folder: Folder):
        super().__init__(folder, raw_schema(*self.COLUMNS))
        alert = "previous_type string, risk_type string, risk_level int"
        pull = raw_schema(*SERIES_COLUMNS, "wind_speed_ms")
        self.alerts = BatchLog(folder / "alerts", f"{pull}, {alert}")

    def _advance(self, batch_no: int, state: DataFrame, pulls: DataFrame) -> DataFrame:
        rows = state.withColumn("is_new", lit(False)).unionByName(
            filter_dated(pulls).select(*self.COLUMNS, lit(True).alias("is_new"))
        )
        # Of several pulls of the newest reading, the first to arrive was the fresh one.
        freshness = struct(
            "api_timestamp",
            -to_micros("ingestion_timestamp"),
            bitwise_not("id"),
            risk_type(),
        )
        alerts = (
            _add_running_aggregates(rows, last_fresh=max_before(freshness))
            .filter(
                "is_new and (last_fresh is null or api_timestamp > last_fresh.api_timestamp)"
            )
            .select("*", risk_type(), risk_level())
            .withColumn("previous_type", coalesce("last_fresh.risk_type", lit(NORMAL)))
            .filter("risk_type != previous_type")
        )
        self.alerts.append(batch_no, alerts)
        last_fresh = max_by(struct(*self.COLUMNS), freshness).alias("pull")
        return rows.groupBy(*CITY_KEY).agg(last_fresh).select("pull.*")

    def read(self) -> DataFrame:
        """All alerts so far."""
        return self.alerts.read()


class RunningAnomaliesJob(_ArrivalOrderJob):
    """Flags temperatures far from all that their city reported before. The state is exact sums."""

    COLUMNS = (*SERIES_COLUMNS, "ingestion_timestamp")

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            f"city_name string, count bigint, sum {TOTAL_TYPE}, squares {SUM_OF_SQUARES_TYPE}",
        )
        prior = "prior_count bigint, prior_mean double, prior_stddev double"
        self.flags = BatchLog(
            folder / "flags", f"{raw_schema(*SERIES_COLUMNS)}, {prior}"
        )

    def _advance(self, batch_no: int, state: DataFrame, pulls: DataFrame) -> DataFrame:
        temperature = col("temperature_c")
        terms = {
            "count": lit(1),
            "sum": temperature,
            "squares": temperature * temperature,
        }
        rows = (
            pulls.select(*self.COLUMNS)
            .filter(temperature.isNotNull())
            .withColumns(terms)
            .unionByName(state, allowMissingColumns=True)
        )
        prior = Moments.named("prior")
        flagged = (
            _add_running_aggregates(
                rows, **{f"prior_{name}": sum_before(name) for name in terms}
            )
            .filter(prior.count >= MIN_PRIOR_VALUES)
            .filter(prior.is_beyond(temperature, ANOMALY_SIGMAS))
            .select(
                *SERIES_COLUMNS,
                "prior_count",
                prior.mean.alias("prior_mean"),
                prior.stddev.alias("prior_stddev"),
            )
        )
        self.flags.append(batch_no, flagged)
        return rows.groupBy(*CITY_KEY).agg(*(F.sum(name).alias(name) for name in terms))

    def read(self) -> DataFrame:
        """All flagged pulls so far."""
        return self.flags.read()


class ClosedDaysJob(_ArrivalOrderJob):
    """Publishes a city's daily extremes once, when the day closes, and sets later rows aside.

    Each city has its own clock, which a watermark, being global, could not give. The state is a
    city's open days, of which there are at most `CLOSING_DAYS`.
    """

    COLUMNS = ("city_name", "api_timestamp", *ARRIVAL_ORDER, "temp_max_c", "temp_min_c")

    def __init__(self, folder: Folder):
        day = (
            "city_name string, weather_date date, row_count bigint, "
            f"max_temp {MEASURE_TYPE}, min_temp {MEASURE_TYPE}"
        )
        super().__init__(folder, day)
        self.published = BatchLog(folder / "days", day)
        self.late = BatchLog(folder / "late", raw_schema(*self.COLUMNS))

    def _advance(self, batch_no: int, state: DataFrame, pulls: DataFrame) -> DataFrame:
        open_days = state.withColumnsRenamed(
            {"max_temp": "temp_max_c", "min_temp": "temp_min_c"}
        )
        rows = (
            filter_dated(pulls)
            .select(*self.COLUMNS, weather_date(), lit(1).alias("row_count"))
            .unionByName(open_days, allowMissingColumns=True)
            .withColumn("id", coalesce("id", unix_date("weather_date")))
        )
        is_closed = expr(
            f"(datediff(newest_date, weather_date) >= {ALLOWED_LATENESS_DAYS}) is true"
        )
        arrived = checkpoint(
            _add_running_aggregates(rows, newest_date=max_before("weather_date"))
        )
        days = (
            arrived.filter(~is_closed)
            .groupBy(*CITY_DAY_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.max("temp_max_c").alias("max_temp"),
                F.min("temp_min_c").alias("min_temp"),
            )
            .withColumn(
                "newest_date", F.max("weather_date").over(Window.partitionBy(*CITY_KEY))
            )
        )
        side_by_side(
            arrived.sparkSession,
            [
                lambda: self.published.append(batch_no, days.filter(is_closed)),
                lambda: self.late.append(batch_no, arrived.filter(is_closed)),
            ],
        )
        return days.filter(~is_closed)

    def read(self) -> DataFrame:
        """Every closed day as it was published, with the number of rows that came too late."""
        late = (
            self.late.read()
            .groupBy(*CITY_KEY, weather_date())
            .agg(count("*").alias("late_rows"))
        )
        counts = ["row_count", "late_rows"]
        days = (
            self.published.read()
            .join(late, list(CITY_DAY_KEY), "full")
            .fillna(0, counts)
        )
        return days.select(*CITY_DAY_KEY, *counts, "max_temp", "min_temp")
