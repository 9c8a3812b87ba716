"""Replay a stored table through a streaming job to backfill it or test restart recovery."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from skyledger.functions.times import from_micros, to_micros
from skyledger.streaming.jobs import StreamJob


def split_into_batches(
    df: DataFrame, arrival: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into up to `num_batches` batches of similar size, in arrival order.

    `arrival` must name a timestamp column with no nulls.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(percentile_approx(to_micros(arrival), quantiles, 100)).first()[0]
        if quantiles
        else []
    )
    for cutoff in sorted(set(cutoffs or [])):
        in_batch = col(arrival) <= from_micros(lit(cutoff))
        yield df.filter(in_batch)
        df = df.filter(~in_batch)
    yield df


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival: str = "ingestion_timestamp",
    num_batches: int = 3,
) -> DataFrame:
    """Stream `df` through the job in batches ordered by arrival and return the job's result.

    The query stops after each batch and restarts from its checkpoint for the next, so it never
    reads a partially written batch.
    """
    landing = job.folder / "landing"
    columns = StructType.fromDDL(job.schema).names
    for batch_df in split_into_batches(df, arrival, num_batches):
        batch_df.select(*columns).write.mode("append").parquet(landing.path)
        job.start(landing).awaitTermination()
    return job.read()
