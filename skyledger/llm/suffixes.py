"""Task-local suffix selection, sorting and comparison. See `repeats` for how these are used."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import arrays

ANCHORS_SCHEMA = "anchors array<struct<hash: bigint, at: int, first: int, last: int>>"
MATCHES_SCHEMA = "text_key binary, start bigint, end bigint, window binary"

_LOW_32_MASK = np.uint64(2**32 - 1)


def anchor_prefix_length(length: int) -> int:
    """Return how many bytes, starting at the anchor, always fit in a `length`-byte window."""
    return max(8, length // 2)


def find_anchors(length: int, texts: pa.Array) -> list[pa.Array]:
    """Find the anchors (minimizers) of texts that are at least `length` bytes long.

    A window's anchor is the position whose next eight bytes have the lowest hash, among those at
    least `anchor_prefix_length` bytes from its end. Identical windows therefore have anchors at
    the same relative offset. Each anchor records its position (`at`), the range of window starts
    it covers (`first` to `last`) and the `hash` of its prefix.
    """
    (data, offsets), prefix_len = arrays.pack_texts(texts), anchor_prefix_length(length)
    ngrams = arrays.sliding_uint64(data.tobytes())[:-1]
    sort_keys = ngrams * arrays.HASH_MULTIPLIER & ~_LOW_32_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    minimizers = arrays.sliding_minimum(sort_keys, length - prefix_len + 1)

    ends = offsets[1:] - length + 1
    bounds = np.unique(
        np.concatenate([arrays.run_offsets(minimizers), offsets[:-1], ends])
    )
    text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < ends[text_ids]
    first, last, text_ids = (
        bounds[:-1][is_valid],
        bounds[1:][is_valid] - 1,
        text_ids[is_valid],
    )
    anchor_pos = (minimizers[first] & _LOW_32_MASK).astype(np.int64)

    hashes = np.zeros(len(anchor_pos), np.uint64)
    for shift in (*range(0, prefix_len - 8, 8), prefix_len - 8):
        hashes = arrays.mix(hashes + ngrams[anchor_pos + shift])
    relative_pos = (
        (pos - offsets[text_ids]).astype(np.int32) for pos in (anchor_pos, first, last)
    )
    names = ["hash", "at", "first", "last"]
    anchors = pa.StructArray.from_arrays([hashes.view(np.int64), *relative_pos], names)
    return [
        arrays.to_list_array(
            np.searchsorted(text_ids, np.arange(len(offsets))), anchors
        )
    ]


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `keys` lexicographically.

    Follows Bentley and Sedgewick (1997): each segment of rows is partitioned three ways around a
    pivot, and only the equal partition advances to the next column. Each step is vectorized across
    all unfinished segments.
    """
    num_rows, num_cols = keys.shape
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < num_cols)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        indices = arrays.concat_ranges(starts, sizes)
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[order[indices], depths[segment_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][segment_ids]
        partition_ids = 3 * segment_ids + (values >= pivots) + (values > pivots)
        order[indices] = order[indices[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (starts[:, None] + partition_sizes.cumsum(1) - partition_sizes).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class _SortedStrings:
    """Sorted byte strings of at most `longest` bytes, with a longest common prefix (LCP) array."""

    def __init__(self, strings: pa.Array, longest: int):
        data, offsets = arrays.pack_texts(strings)
        self.sizes = np.diff(offsets)
        self.grid = np.zeros((len(strings), 8 * (longest // 8 + 1)), np.uint8)
        self.grid[np.arange(self.grid.shape[1]) < self.sizes[:, None]] = data
        self.order = multikey_quicksort(self.grid.view(">u8").astype(np.uint64))

        sorted_grid = self.grid[self.order]
        is_mismatch = sorted_grid[1:] != sorted_grid[:-1]
        is_mismatch[:, -1] = True
        self._shared, self._ranks = is_mismatch.argmax(1), np.argsort(self.order)

    def classes(self, prefix_len: int) -> np.ndarray:
        """Return a group ID per string, equal where the first `prefix_len` bytes match."""
        return arrays.sizes_to_offsets(self._shared < prefix_len)[self._ranks]


def compare_bucket(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort one range of suffixes (text_key, at, before, suffix) and yield `MATCHES_SCHEMA` rows.

    A row with a null window is a duplicated span. The range's first and last prefix groups may
    continue in other ranges, so each of their distinct windows is emitted once for comparison
    across ranges.
    """
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    batches.clear()
    keys = bucket["text_key"]
    anchor_pos = bucket["at"].to_numpy()
    prefix_len = anchor_prefix_length(length)
    after = _SortedStrings(bucket["suffix"], length)
    before = _SortedStrings(pc.binary_reverse(bucket["before"]), length - prefix_len)
    prefix_ids = after.classes(prefix_len)
    is_boundary = (prefix_ids == 0) | (prefix_ids == prefix_ids.max())

    def build_matches(
        rows: np.ndarray, start: np.ndarray, end: np.ndarray, window: pa.Array
    ):
        columns = [keys.take(rows), start, end, window.cast(pa.binary())]
        return pa.record_batch(columns, names=["text_key", "start", "end", "window"])

    # All of an anchor's windows overlap at the anchor, so its duplicated windows form one span.
    starts = anchor_pos.copy()
    ends = anchor_pos.copy()
    for shift in range(length - prefix_len + 1):
        has_window = (before.sizes >= shift) & (after.sizes >= length - shift)
        rows = after.order[has_window[after.order]]
        window_ids = (
            after.classes(length - shift)[rows] * len(anchor_pos)
            + before.classes(shift)[rows]
        )
        order = np.argsort(window_ids, kind="stable")
        rows, runs = rows[order], arrays.run_offsets(window_ids[order])
        duplicate_rows = rows[np.repeat(np.diff(runs) > 1, np.diff(runs))]
        starts[duplicate_rows] = anchor_pos[duplicate_rows] - shift
        ends[duplicate_rows] = np.maximum(
            ends[duplicate_rows], starts[duplicate_rows] + length
        )

        boundary_rows = rows[runs[:-1]][is_boundary[rows[runs[:-1]]]]
        if len(boundary_rows):
            parts = [
                before.grid[boundary_rows, :shift][:, ::-1],
                after.grid[boundary_rows, : length - shift],
            ]
            data = pa.py_buffer(np.hstack(parts).tobytes())
            window = pa.Array.from_buffers(
                pa.binary(length), len(boundary_rows), [None, data]
            )
            yield build_matches(
                boundary_rows,
                anchor_pos[boundary_rows] - shift,
                anchor_pos[boundary_rows] - shift + length,
                window,
            )
    matched_rows = np.flatnonzero(ends > starts)
    yield build_matches(
        matched_rows,
        starts[matched_rows],
        ends[matched_rows],
        pa.nulls(len(matched_rows)),
    )
