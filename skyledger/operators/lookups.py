"""Joins against lookup tables with one row per key, such as per-city statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from skyledger.operators.slices import Slices
from skyledger.sources.scratch import checkpoint

BROADCAST_BYTES_SETTING = "spark.skyledger.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    split_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    min_slice_rows: int | None = None,
) -> DataFrame:
    """Join `df` with `lookup_df`, which must have at most one row per key.

    The lookup grows with the number of keys, so it is checkpointed and measured first. A small
    lookup is broadcast to avoid shuffling `df`. Otherwise both sides are shuffled in a salted
    join, with `Slices` splitting skewed keys into ranges of `split_by`. If `df` is expensive to
    compute, pass a cheaper, similarly distributed DataFrame as `like` to detect the skewed keys.
    """
    lookup_df = checkpoint(lookup_df)
    max_broadcast_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    if _json_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    slices = Slices(df if like is None else like, keys, split_by, min_slice_rows)
    return slices.join(df, lookup_df, how)


def _json_size_bytes(df: DataFrame) -> int:
    """Estimate size as JSON bytes, which errs high because every row repeats the column names."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return df.agg(F.sum(octet_length(row_json))).first()[0] or 0
