"""Winnowing fingerprints for word windows, and a join for inputs too large for a single task.

For each distinct text, only its fingerprints are joined against the benchmark's. Each matching
fingerprint is then expanded to the windows that selected it, and those are joined to the benchmark
windows on their 64-bit hashes. Frequent fingerprints are broadcast and frequent windows are salted.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    struct,
)

from skyledger.llm import arrays
from skyledger.llm.arrays import NOT_ALPHANUMERIC, Words, split_words
from skyledger.llm.frames import (
    join_skewed,
    join_salted,
    materialize,
    with_computed_columns,
)

_WINDOWS_SCHEMA = "windows array<struct<start: bigint, end: bigint, fingerprint: bigint, hash: bigint>>"


class Windows(NamedTuple):
    """Word windows, each with its source text index and its offsets in the flattened word array."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray
    hashes: np.ndarray


def winnow(word_hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a word sequence's fingerprints and the offsets of the windows that selected each."""
    ngram_size = (length + 1) // 2
    min_hashes = arrays.sliding_minimum(
        arrays.ngram_hashes(word_hashes, ngram_size), length - ngram_size + 1
    )
    offsets = arrays.run_offsets(min_hashes)
    return min_hashes[offsets[:-1]], offsets


def extract_windows(words: Words, length: int, text_mask: np.ndarray) -> Windows:
    """Return all `length`-word windows of the selected texts, which must be at least that long."""
    text_indices = np.flatnonzero(text_mask)
    window_counts = np.diff(words.offsets)[text_indices] - length + 1
    starts = arrays.concat_ranges(words.offsets[text_indices], window_counts)
    fingerprints, offsets = winnow(words.hashes, length)
    return Windows(
        np.repeat(text_indices, window_counts),
        starts,
        starts + length,
        np.repeat(fingerprints, np.diff(offsets))[starts],
        arrays.ngram_hashes(words.hashes, length)[starts],
    )


def shared_windows(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return (text_key, spans, item_ids) for the distinct `texts` that share a window with `items`.

    Spans may overlap and ids may repeat. Both arrays are unordered.
    """
    text = col("text")
    item_windows = with_computed_columns(
        items, [text], partial(_item_windows, window), _WINDOWS_SCHEMA
    )
    item_windows = materialize(
        item_windows.select("item_id", inline("windows")), "item-windows"
    )
    lengths = [
        length
        for (length,) in item_windows.selectExpr("end - start").distinct().collect()
    ]

    fingerprints = with_computed_columns(
        texts, [text], partial(_compute_fingerprints, lengths), "prints array<bigint>"
    )
    fingerprints = materialize(
        fingerprints.select("text_key", "prints"), "fingerprints"
    )
    fingerprints = fingerprints.select(
        "text_key", explode(array_distinct("prints")).alias("fingerprint")
    )
    counts = fingerprints.groupBy("fingerprint").count()
    shared_counts = materialize(
        counts.join(item_windows.select("fingerprint").distinct(), "fingerprint"),
        "shared",
    )
    hits = join_skewed(fingerprints, shared_counts, "fingerprint").groupBy("text_key")
    hit_texts = texts.join(
        hits.agg(collect_list("fingerprint").alias("hits")), "text_key"
    )

    candidates = with_computed_columns(
        hit_texts,
        [text, col("hits")],
        partial(_extend_matches, lengths),
        _WINDOWS_SCHEMA,
    )
    candidates = materialize(
        candidates.select("text_key", inline("windows")), "extended-hits"
    )
    item_ids_by_hash = item_windows.groupBy("hash").agg(
        collect_set("item_id").alias("item_ids")
    )
    matches = join_salted(
        candidates, item_ids_by_hash, candidates.groupBy("hash").count(), "hash"
    )
    return matches.groupBy("text_key").agg(
        collect_list(struct("start", "end")).alias("spans"),
        flatten(collect_set("item_ids")).alias("item_ids"),
    )


def _item_windows(window: int, texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    lengths = np.minimum(np.diff(words.offsets), window)
    parts = [
        extract_windows(words, n, lengths == n)
        for n in np.unique(lengths[lengths > 0]).tolist()
    ]
    return [_to_list_array(words, parts)]


def _text_windows(words: Words, lengths: Sequence[int]) -> list[Windows]:
    return [
        extract_windows(words, length, np.diff(words.offsets) >= length)
        for length in lengths
    ]


def _compute_fingerprints(lengths: Sequence[int], texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    first_windows = [
        _filter_windows(part, arrays.run_offsets(part.owners, part.fingerprints)[:-1])
        for part in _text_windows(words, lengths)
    ]
    window_lists = _to_list_array(words, first_windows)
    return [
        arrays.to_list_array(
            window_lists.offsets, window_lists.values.field("fingerprint")
        )
    ]


def _extend_matches(
    lengths: Sequence[int], texts: pa.Array, hits: pa.Array
) -> list[pa.Array]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    hit_fingerprints = hits.flatten().to_numpy().view(np.uint64)
    parts = [
        _filter_windows(part, np.isin(part.fingerprints, hit_fingerprints))
        for part in _text_windows(words, lengths)
    ]
    return [_to_list_array(words, parts)]


def _filter_windows(windows: Windows, indexer: np.ndarray) -> Windows:
    return Windows(*(column[indexer] for column in windows))


def _to_list_array(words: Words, parts: Sequence[Windows]) -> pa.ListArray:
    """Build one `_WINDOWS_SCHEMA` list per text, with offsets relative to the text's first word."""
    empty = Windows(*np.empty((len(Windows._fields), 0), np.int64))
    columns = (
        [chunk.view(np.int64) for chunk in chunks] for chunks in zip(empty, *parts)
    )
    combined = Windows(*map(np.concatenate, columns))
    combined = _filter_windows(combined, np.argsort(combined.owners, kind="stable"))
    text_starts = words.offsets[combined.owners]
    fields = [
        combined.starts - text_starts,
        combined.ends - text_starts,
        combined.fingerprints,
        combined.hashes,
    ]
    windows = pa.StructArray.from_arrays(
        fields, ["start", "end", "fingerprint", "hash"]
    )
    return arrays.to_list_array(
        np.searchsorted(combined.owners, np.arange(len(words.offsets))), windows
    )
