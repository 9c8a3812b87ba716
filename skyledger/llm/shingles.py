"""Word shingle sets, and counts of the shingles unique to each set in the corpus.

A corpus has about as many shingles as words, too many for one row each. Shingles are pre-aggregated
within each task and shuffled as packed arrays, one per hash bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm import arrays
from skyledger.operators.parallelism import task_count

_PACKED_SCHEMA = "bucket int, keys binary, values binary"
_CHUNK_BYTES = 2**22
_ENTRIES_PER_BUCKET = 2**21
_HALF_HASH_BITS = np.uint64(32)
_SHARED_OWNER = np.uint64(0)

_Entries = tuple[np.ndarray, np.ndarray]


def shingle_sets(texts: pa.Array, size: int) -> _Entries:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than `size` words has a single shingle. A text with no words has none.
    """
    words = arrays.split_words(texts, arrays.WHITE_SPACE)
    counts = np.diff(words.offsets)
    pad_counts = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_counts), 0)
    starts = arrays.sizes_to_offsets(counts + pad_counts)[:-1]
    counts = np.maximum(counts + pad_counts - size + 1, 0)

    hashes = arrays.ngram_hashes(padded, size)[arrays.concat_ranges(starts, counts)]
    offsets = arrays.sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_offsets = arrays.run_offsets(hashes, arrays.offsets_to_segment_ids(offsets))
    return hashes[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each shingle set."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[offsets])


def private_counts(
    texts_df: DataFrame, size: int, percent: int, total_shingles: int
) -> DataFrame:
    """Count the shingles unique to each set's prefix, as (set_hash, n_private).

    Applies prefix filtering to `texts_df` (text). A set must share at least T shingles, `percent`
    of its size, with any similar set. The lowest fifth of the shared hashes always remains after
    dropping either set's highest 4T/5 hashes, so only that prefix is emitted. A set with more
    private shingles than its size minus T cannot be similar to any other set.

    `total_shingles` is the number of shingles across all distinct sets. Within a bucket, shingles
    are keyed by 32 bits of their hash, so collisions may undercount slightly but never overcount.
    """
    total_shingles = _prefix_length(total_shingles, percent)
    buckets = max(
        task_count(texts_df.sparkSession), -(-total_shingles // _ENTRIES_PER_BUCKET)
    )

    def count_per_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owners = _combine_entries(batches, np.uint32, np.uint64, _resolve_owners)
        owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        yield _partition_by_hash(owners, counts.astype(np.uint32), np.uint64, buckets)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, counts = _combine_entries(batches, np.uint64, np.uint32, _sum_by_key)
        yield pa.record_batch(
            {"set_hash": owners.view(np.int64), "n_private": counts.astype(int)}
        )

    def apply_per_bucket(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            df.repartitionById(buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    owners_df = texts_df.select("text").mapInArrow(
        partial(_emit_shingle_owners, size, percent, buckets), _PACKED_SCHEMA
    )
    partial_counts_df = apply_per_bucket(owners_df, count_per_owner, _PACKED_SCHEMA)
    return apply_per_bucket(
        partial_counts_df, sum_counts, "set_hash bigint, n_private bigint"
    )


def _prefix_length(sizes: int | np.ndarray, percent: int) -> int | np.ndarray:
    return sizes - (sizes * percent + 99) // 100 * 4 // 5


def _emit_shingle_owners(
    size: int, percent: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text chunk's distinct prefix shingles, with their owning set unless shared."""
    for batch in batches:
        texts = batch["text"]
        for chunk in arrays.iter_chunk_slices(
            pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
        ):
            hashes, offsets = shingle_sets(texts[chunk], size)
            prefix_lengths = _prefix_length(np.diff(offsets), percent)
            owners = np.repeat(set_hashes(hashes, offsets), prefix_lengths)
            prefix_hashes = arrays.mix(
                hashes[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
            )
            yield _partition_by_hash(
                *_resolve_owners(prefix_hashes, owners), np.uint32, buckets
            )


def _resolve_owners(keys: np.ndarray, owners: np.ndarray) -> _Entries:
    """Deduplicate keys, mapping each to its only owner or to `_SHARED_OWNER`.

    Input order is preserved because runs of the same owner compress well.
    """
    order = np.argsort(keys)
    runs = arrays.run_offsets(keys[order])[:-1]
    sorted_owners = owners[order]
    has_one_owner = np.minimum.reduceat(sorted_owners, runs) == np.maximum.reduceat(
        sorted_owners, runs
    )
    keep_mask, is_private = np.zeros((2, len(keys)), bool)
    keep_mask[order[runs]], is_private[order[runs]] = True, has_one_owner
    return keys[keep_mask], np.where(is_private, owners, _SHARED_OWNER)[keep_mask]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> _Entries:
    keys, group_ids = np.unique(keys, return_inverse=True)
    return keys, np.bincount(group_ids, values).astype(values.dtype)


def _partition_by_hash(
    hashes: np.ndarray, values: np.ndarray, key_type: type, buckets: int
) -> pa.RecordBatch:
    """Partition by the upper 32 hash bits into one `_PACKED_SCHEMA` row per non-empty bucket."""
    bucket_ids = (hashes >> _HALF_HASH_BITS) * np.uint64(buckets) >> _HALF_HASH_BITS
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    offsets = arrays.run_offsets(bucket_ids[order])

    def pack(column: np.ndarray) -> pa.Array:
        byte_offsets = (offsets * column.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(column[order])]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    distinct_bucket_ids = bucket_ids[order[offsets[:-1]]].astype(np.int32)
    columns = [distinct_bucket_ids, pack(hashes.astype(key_type)), pack(values)]
    return pa.record_batch(columns, names=["bucket", "keys", "values"])


def _combine_entries(
    batches: Iterator[pa.RecordBatch],
    key_type: type,
    value_type: type,
    combine: Callable,
) -> _Entries:
    """Aggregate a bucket's entries incrementally, so hot keys do not accumulate in memory."""
    chunks, num_pending = [], 0
    for batch in batches:
        keys, values = (
            arrays.pack_texts(batch[name])[0].copy() for name in ("keys", "values")
        )
        chunks.append((keys.view(key_type), values.view(value_type)))
        num_pending += len(chunks[-1][0])
        if num_pending > 2 * _ENTRIES_PER_BUCKET:
            chunks = [combine(*map(np.concatenate, zip(*chunks)))]
            num_pending = 0
    keys, values = map(np.concatenate, zip(*chunks))
    chunks.clear()
    return combine(keys, values)
