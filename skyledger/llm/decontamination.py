"""Detect benchmark contamination in training data by winnowing (Schleimer et al., SIGMOD 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Equal windows have equal
fingerprints, so no shared window is missed, and adjacent windows usually share a fingerprint, so
each text has only a few. Document fingerprints are joined with benchmark fingerprints, and each
match is expanded to the windows that produced it and verified word by word.

The benchmark's size determines the join strategy. A small one is broadcast to avoid shuffling the
documents. A larger one uses the shuffle join in `winnowing`, which gives the same result.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, octet_length

from skyledger.llm import arrays
from skyledger.llm.arrays import NOT_ALPHANUMERIC, Words, split_words
from skyledger.llm.frames import (
    materialize_and_clean_up,
    join_salted,
    unpack_row,
    text_key,
    utf8,
    pack_row,
    with_computed_columns,
)
from skyledger.llm.winnowing import shared_windows, extract_windows, winnow

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


class _Postings(NamedTuple):
    """Posting lists for the benchmark's distinct windows of one length, sorted by hash."""

    length: int
    fingerprints: pd.Index
    hashes: np.ndarray
    starts: np.ndarray  # word offset in the benchmark of one occurrence of each window
    item_offsets: np.ndarray
    items: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """An in-memory index of the entire benchmark, held by each task."""

    item_ids: list[str | None]
    words: np.ndarray
    windows: list[_Postings]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    text_col: str = "text",
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate `docs` with their overlap with the `benchmark` items (item_id, text).

    Text is split into words on ASCII punctuation, whitespace and control characters. Words are
    ASCII-lowercased and compared by 64-bit hash. A window is any `window_size` consecutive words
    of an item, or the whole item if it is shorter. These columns are added or replaced:

        n_words    the number of words in the document
        n_hit      the number of words covered by a matching window
        hit_spans  the maximal runs of matched words, as zero-based, end-exclusive (start, end)
        item_ids   the distinct ids of the matching items, as sorted strings

    Null text has no words. Items with a null id still match but are not listed, and items sharing
    an id count once. Returns one row per row of `docs`, including duplicates; an empty benchmark
    matches nothing. A benchmark larger than `broadcast_bytes` is never collected on one node.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    size = items.agg(
        F.sum(octet_length(concat_ws("", "item_id", "text")) + 16)
    ).first()[0]
    if (size or 0) > broadcast_bytes:
        return _find_with_shuffle_join(docs, items, window_size, text_col)
    index = _build_index(items.toArrow(), window_size)
    return with_computed_columns(
        docs, [utf8(text_col)], partial(_scan_texts, index), _RESULT_SCHEMA
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop the rows of `docs` whose `text` contains a benchmark window; keep the rest unchanged."""
    annotated = find_contamination(
        docs.select(pack_row(), "text"), benchmark, window_size
    )
    return annotated.where("n_hit = 0").select("row.*")


def _find_with_shuffle_join(
    docs: DataFrame, items: DataFrame, window_size: int, text_col: str
) -> DataFrame:
    join_key = text_key(text_col).alias("text_key")
    texts = docs.select(join_key, utf8(text_col).alias("text"))
    search = partial(
        shared_windows, texts.dropDuplicates(["text_key"]), items, window_size
    )
    matches = materialize_and_clean_up(docs.sparkSession, search, "hits")
    key_counts = texts.groupBy("text_key").count()
    joined = join_salted(
        docs.select(pack_row(), join_key), matches, key_counts, "text_key", "left"
    )
    hits = (coalesce(name, F.array()) for name in ("spans", "item_ids"))
    joined = with_computed_columns(
        joined, [utf8(col("row")[text_col]), *hits], _merge_hits, _RESULT_SCHEMA
    )
    result_cols = ("n_words", "n_hit", "hit_spans", "item_ids")
    return unpack_row(joined, **{name: col(name) for name in result_cols})


def _build_index(items: pa.Table, window_size: int) -> _BenchmarkIndex:
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    lengths = np.minimum(np.diff(words.offsets), window_size)
    postings = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx, starts, _, fingerprints, hashes = extract_windows(
            words, length, lengths == length
        )
        order = np.argsort(hashes, kind="stable")
        order = order[arrays.run_offsets(hashes[order], item_idx[order])[:-1]]
        offsets = arrays.run_offsets(hashes[order])
        first_idx = order[offsets[:-1]]
        fields = (
            array.astype(np.int32)
            for array in (starts[first_idx], offsets, item_idx[order])
        )
        fingerprints = pd.Index(np.unique(fingerprints))
        postings.append(_Postings(length, fingerprints, hashes[first_idx], *fields))
    return _BenchmarkIndex(items["item_id"].to_pylist(), words.hashes, postings)


def _find_occurrences(
    index: _BenchmarkIndex, postings: _Postings, words: Words
) -> tuple[np.ndarray, ...]:
    """Return the word offset, document index and window index of each match with `postings`."""
    fingerprints, offsets = winnow(words.hashes, postings.length)
    hits = np.flatnonzero(postings.fingerprints.get_indexer(fingerprints) >= 0)
    starts = arrays.concat_ranges(offsets[hits], np.diff(offsets)[hits])

    window_idx = arrays.find(
        postings.hashes, arrays.ngram_hashes(words.hashes, postings.length)[starts]
    )
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    is_match = (window_idx >= 0) & (
        starts + postings.length <= words.offsets[doc_idx + 1]
    )
    for shift in range(postings.length):
        is_match &= (
            words.hashes[starts + shift]
            == index.words[postings.starts[window_idx] + shift]
        )
    return starts[is_match], doc_idx[is_match], window_idx[is_match]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left * 2**32 + right), 2**32)


def _scan_texts(index: _BenchmarkIndex, texts: pa.Array) -> list:
    """Match `texts` against the benchmark index and return the `_RESULT_SCHEMA` columns."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    is_hit = np.zeros(len(words.hashes), bool)
    item_ids_by_doc = [set() for _ in range(len(texts))]
    for postings in index.windows:
        starts, doc_idx, window_idx = _find_occurrences(index, postings, words)
        for shift in range(postings.length):
            is_hit[starts + shift] = True
        doc_idx, window_idx = _distinct_pairs(doc_idx, window_idx)
        counts = (
            postings.item_offsets[window_idx + 1] - postings.item_offsets[window_idx]
        )
        item_idx = postings.items[
            arrays.concat_ranges(postings.item_offsets[window_idx], counts)
        ]
        for doc, item in zip(*_distinct_pairs(np.repeat(doc_idx, counts), item_idx)):
            item_ids_by_doc[doc].add(index.item_ids[item])
    return _build_result(words, is_hit, item_ids_by_doc)


def _merge_hits(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> list:
    """Merge precomputed hits into the `_RESULT_SCHEMA` columns."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    is_hit = np.zeros(len(words.hashes), bool)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    doc_offsets = np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
    is_hit[arrays.concat_ranges(doc_offsets + starts, ends - starts)] = True
    return _build_result(words, is_hit, [set(ids) for ids in item_ids.to_pylist()])


def _build_result(words: Words, is_hit: np.ndarray, item_ids_by_doc: list[set]) -> list:
    hit_idx = np.flatnonzero(is_hit)
    doc_idx = np.searchsorted(words.offsets, hit_idx, "right") - 1
    runs = arrays.run_offsets(doc_idx, hit_idx - np.arange(len(hit_idx)))
    span_docs = doc_idx[runs[:-1]]
    starts = hit_idx[runs[:-1]] - words.offsets[span_docs]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(runs)], ["start", "end"]
    )
    return [
        np.diff(words.offsets),
        np.bincount(doc_idx, minlength=len(item_ids_by_doc)),
        arrays.to_list_array(
            np.searchsorted(span_docs, np.arange(len(item_ids_by_doc) + 1)), spans
        ),
        [sorted(ids - {None}) for ids in item_ids_by_doc],
    ]
