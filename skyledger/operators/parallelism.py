"""Repartitioning helpers for stages where Spark's size-based partitioning leaves cores idle."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.skyledger.rowsPerTask"

_DEFAULT_TASK_ROWS = 200_000


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a large stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_to_task_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input before a fan-out, so Spark does not coalesce its partitions."""
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by row count, for work that needs far more memory than its input size."""
    spark = df.sparkSession
    num_tasks = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
