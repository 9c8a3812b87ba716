"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    substring,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.llm.arrays import iter_chunk_slices
from skyledger.operators.parallelism import task_count
from skyledger.sources.files import Folder
from skyledger.sources.scratch import new_folder, temporary_folders

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_HOT_KEYS = 10_000
_MIN_HOT_KEY_ROWS = 200


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_key(text: Column | str) -> Column:
    """Return a 128-bit content hash with negligible collision risk, treating null as empty."""
    return unhex(substring(sha2(utf8(text), 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return transform(array(value), func)[0]


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns packed by `pack_row` and add `columns`, replacing any of the same name."""
    names = rows.schema["row"].dataType.names
    unpacked = {
        name.lower() if name.lower() in columns else name: col("row")[name]
        for name in names
    }
    return rows.select(
        *(column.alias(name) for name, column in (unpacked | columns).items())
    )


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    chunk_size: int = 2**20,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing any of the same name.

    `compute` receives one Arrow array per input and returns one array per new column. `inputs` must
    be non-null text or array columns. Each call processes about `chunk_size` bytes or elements, so
    its memory usage is independent of Spark's batch size.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(sum(map(_lengths, columns)), chunk_size):
                results = compute(*(column[chunk] for column in columns))
                typed = [
                    _as_arrow(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(typed, fields=fields)

    computed = arrow_udf(compute_in_chunks, struct)(F.struct(*inputs))
    return rows.withColumns({name: computed[name] for name in struct.names})


def _lengths(column: pa.Array) -> np.ndarray:
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    return length(column).to_numpy().astype(np.int64)


def _as_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch storage, delete their shuffle files, and read them back.

    This bounds a multi-step job's disk usage by its largest step rather than the sum of all steps.
    """
    return _write_and_reload(rows, new_folder(rows.sparkSession, label))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it materialized."""
    folder = new_folder(spark, label)
    with temporary_folders():
        return _write_and_reload(build(), folder)


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(folder.path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def join_skewed(
    rows: DataFrame, key_counts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` with `key_counts`, which has one row per key with its `count` in `rows`.

    A bounded number of hot keys are broadcast to avoid shuffling their rows. Each shuffled key has
    few rows, or at most 1/10,000 of the total, so `key_counts` may omit only rare keys.
    Both sides are read twice and should be cheap to compute.
    """
    hot_keys = broadcast(_find_hot_keys(key_counts, key))
    return (
        rows.join(hot_keys, key, "anti")
        .join(key_counts, key, how)
        .unionByName(rows.join(hot_keys, key))
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` with a `lookup` whose rows, one per key, may be too wide to broadcast.

    `key_counts` has each key's `count` in `rows`. Rows with a hot key are salted by source
    partition id to spread them across tasks, and the `lookup` row is replicated for each salt.
    """
    salts_per_key = least(
        ceil(col("count") / _MIN_HOT_KEY_ROWS), lit(task_count(rows.sparkSession))
    )
    hot_keys = broadcast(
        materialize(
            _find_hot_keys(key_counts, key).select(key, salts_per_key.alias("salts")),
            "salts",
        )
    )
    n_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")

    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    salted_rows = add_salt(rows, spark_partition_id() % n_salts)
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt")


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    hot_keys = key_counts.where(col("count") >= _MIN_HOT_KEY_ROWS)
    return hot_keys.orderBy(desc("count"), key).limit(_MAX_HOT_KEYS)
