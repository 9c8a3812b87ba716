"""Streaming job definitions, each with its input schema and target table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.incremental.episodes import RainEpisodes
from skyledger.incremental.observations import DeduplicatedObservations
from skyledger.incremental.summaries import DailySummary, RollingConditions
from skyledger.marts.current import (
    LATEST_COLUMNS,
    RISK_EVIDENCE_COLUMNS,
    cities_at_risk,
    latest_by_city,
)
from skyledger.observations import ARRIVAL_ORDER, READING_KEY
from skyledger.plans.ingest import RawLayer
from skyledger.schemas import (
    API_RESPONSES,
    COORDINATE_TYPE,
    OBSERVATION_COLUMNS,
    raw_schema,
)
from skyledger.sources.files import Folder
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import DEFAULT_GRAIN, SnapshotTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.arrival import (
    ClosedDaysJob,
    RiskAlertsJob,
    RunningAnomaliesJob,
)


@dataclass(frozen=True)
class StreamJob:
    """A job that streams Parquet files into a target table.

    Attributes:
        folder: Location of the job's tables and checkpoint. Reusing a folder resumes the job.
        schema: DDL schema of the columns to read from the input files.
        apply: Handler taking a batch ID and DataFrame. Must be safe to replay on the last batch.
        read: Returns the job's stored result.
        prepare: Optional streaming transformations, possibly stateful, that run before `apply`.
    """

    folder: Folder
    schema: str
    apply: Callable[[int, DataFrame], None]
    read: Callable[[], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        landing: Folder,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process available files and stop, or keep running on an `interval` such as "5 minutes".

        `files_per_batch` limits the micro-batch size, so a backlog is processed oldest file first.
        Jobs that depend on arrival order fail if that puts older rows after newer ones.
        """
        reader = landing.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = reader.parquet(landing.path)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            (self.prepare(stream_df) if self.prepare else stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, batch_id: self.apply(batch_id, batch_df))
            .option("checkpointLocation", (self.folder / "_progress").path)
            .trigger(**trigger)
            .start()
        )


def ingest(folder: Folder, grain: str = DEFAULT_GRAIN) -> StreamJob:
    """Load landed API responses into the raw and quarantine tables of the warehouse at `folder`."""
    raw = RawLayer(Warehouse(folder), grain)

    def read_outcomes() -> DataFrame:
        columns = (
            "ingestion_timestamp",
            *READING_KEY,
            "temperature_c",
            "wind_speed_ms",
            "weather_main",
        )
        accepted = raw.observations.read().selectExpr(
            "response_id", "'accepted' as outcome", *columns
        )
        rejected = raw.quarantine.read().selectExpr(
            "response_id", "reason as outcome", "fetched_at as ingestion_timestamp"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    return StreamJob(
        folder, API_RESPONSES, lambda _, responses: raw.load(responses), read_outcomes
    )


def deduplicate(folder: Folder, grain: str = DEFAULT_GRAIN) -> StreamJob:
    """Upsert observations into the deduplicated table, keeping the last ingested row per key."""
    table = DeduplicatedObservations(folder / "observations", grain)
    schema = raw_schema(*OBSERVATION_COLUMNS)
    return StreamJob(
        folder, schema, table.apply, lambda: table.read().drop("merge_action")
    )


def daily_summary(folder: Folder, grain: str = DEFAULT_GRAIN) -> StreamJob:
    """Update the daily summary incrementally, including late-arriving rows."""
    table = DailySummary(folder / "summary", grain)
    schema = raw_schema(*READING_KEY, *table.TOTALS.sources)
    return StreamJob(
        folder, schema, table.apply, lambda: table.read().drop("refreshed")
    )


def rolling_conditions(folder: Folder, grain: str = DEFAULT_GRAIN) -> StreamJob:
    """Aggregate temperature and wind speed over sliding 24-hour windows."""
    table = RollingConditions(folder / "windows", grain)
    schema = raw_schema(*READING_KEY, *table.TOTALS.sources)
    return StreamJob(folder, schema, table.apply, table.read)


def rain_episodes(folder: Folder, grain: str = DEFAULT_GRAIN) -> StreamJob:
    """Sessionize rainy observations into episodes, merging episodes connected by late rows."""
    table = RainEpisodes(folder / "episodes", grain)
    schema = raw_schema(*READING_KEY, "weather_main", "wind_speed_ms")
    return StreamJob(folder, schema, table.apply, table.read)


def risk_board(folder: Folder, city_geo: DataFrame) -> StreamJob:
    """Maintain a snapshot of cities at risk. Spark's state store holds each city's latest row."""
    board = SnapshotTable(
        folder / "board",
        f"city_name string, lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}, {raw_schema(*RISK_EVIDENCE_COLUMNS)}, "
        "risk_type string, risk_level int",
    )

    def update_board(batch_id: int, latest_df: DataFrame) -> None:
        # Computing the batch commits the state, which must happen exactly once for every partition.
        latest_df = checkpoint(latest_df)
        unchanged = board.read().join(latest_df, "city_name", "left_anti")
        board.replace(unchanged.unionByName(cities_at_risk(latest_df, city_geo)))

    schema = raw_schema(*LATEST_COLUMNS, *ARRIVAL_ORDER)
    return StreamJob(folder, schema, update_board, board.read, prepare=latest_by_city)


def risk_alerts(folder: Folder) -> StreamJob:
    """Log every change in a city's risk."""
    job = RiskAlertsJob(folder)
    return StreamJob(folder, raw_schema(*job.COLUMNS), job.apply, job.read)


def running_anomalies(folder: Folder) -> StreamJob:
    """Log temperatures that are outliers relative to the city's earlier arrivals."""
    job = RunningAnomaliesJob(folder)
    return StreamJob(folder, raw_schema(*job.COLUMNS), job.apply, job.read)


def closed_days(folder: Folder) -> StreamJob:
    """Publish final daily temperature extremes and log late rows separately."""
    job = ClosedDaysJob(folder)
    return StreamJob(folder, raw_schema(*job.COLUMNS), job.apply, job.read)


_PARTITIONED_JOBS = {
    "ingest": ingest,
    "deduplicate": deduplicate,
    "daily-summary": daily_summary,
    "rolling-conditions": rolling_conditions,
    "rain-episodes": rain_episodes,
}
_ARRIVAL_ORDER_JOBS = {
    "risk-alerts": risk_alerts,
    "running-anomalies": running_anomalies,
    "closed-days": closed_days,
}
JOB_NAMES = (*_PARTITIONED_JOBS, "risk-board", *_ARRIVAL_ORDER_JOBS)


def create_job(name: str, folder: Folder, grain: str, city_geo: DataFrame) -> StreamJob:
    """Create a job by its name in `JOB_NAMES`, passing only the arguments it needs."""
    if name in _PARTITIONED_JOBS:
        return _PARTITIONED_JOBS[name](folder, grain)
    return (
        risk_board(folder, city_geo)
        if name == "risk-board"
        else _ARRIVAL_ORDER_JOBS[name](folder)
    )
