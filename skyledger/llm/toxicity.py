"""Toxicity scoring with a bidirectional GRU over word and character features.

Each word has five features: the word itself and its prefix and suffix character n-grams. Each
feature has a learned embedding and a count-based evidence score for occurring only in toxic texts,
which lets the network learn from a few hundred labels. Texts are split into windows with 50%
overlap, and each window is attention-pooled. A document's logit is the mean over its top-k windows,
so no amount of clean text can dilute a toxic passage.

Training collects a bounded sample to the driver. Scoring is row-wise and needs no shuffle.
"""

import ctypes
import platform
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from skyledger.llm import arrays, gru
from skyledger.llm.frames import materialize, utf8, pack_row, with_computed_columns

WINDOW_WORDS = 32
TOP_K_WINDOWS = 4

_STRIDE = WINDOW_WORDS // 2
_PREFIX_BYTES = (4, 6, 8)
_SUFFIX_BYTES = 4
_NUM_FEATURES = len(_PREFIX_BYTES) + 2
_EMBEDDING_SHAPE = (2**15, 4)
_HIDDEN_UNITS = 8
_WINDOWS_PER_BATCH = 512
_WORDS_PER_BATCH = 2**17
# Assumed likelihood ratio of an informative feature in toxic versus clean text.
_INFORMATIVE_ODDS = 100
_MAX_EVIDENCE = 16
_ROUNDS = 5
_STEPS_PER_ROUND = 50
_DOCS_PER_CLASS = 16
_RATE, _EMBEDDING_RATE = 0.03, 0.05


class _EncodedTexts(NamedTuple):
    """A batch of texts encoded as vocabulary IDs, with feature hashes for each vocabulary word."""

    codes: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Without weights, every text with words scores `prior`."""

    prior: float
    weights: gru.Weights | None = None
    embeddings: np.ndarray | None = None
    evidence: tuple[pd.Series, ...] = ()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text. Texts with no words score 0."""
        encoded = _read(texts)
        has_words = np.diff(encoded.offsets) > 0
        if self.weights is None:
            return has_words * self.prior
        evidence = [
            np.append(lookup.to_numpy(), 0)[lookup.index.get_indexer(features)]
            for lookup, features in zip(self.evidence, encoded.features)
        ]
        vectors = _build_input_vectors(
            np.array(evidence, np.float32),
            _embedding_indices(encoded.features),
            self.embeddings,
        )
        windows, text_ids = _build_windows(encoded.codes, encoded.offsets)
        logits = _compute_logits(self.weights, vectors, windows)
        top_indices = _top_window_indices(logits, text_ids)
        counts = np.maximum(np.bincount(text_ids[top_indices], minlength=len(texts)), 1)
        mean_logits = (
            np.bincount(text_ids[top_indices], logits[top_indices], len(texts)) / counts
        )
        return has_words * gru.sigmoid(mean_logits)


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 20 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on `docs_df` (doc_id, text) with the 0/1 labels in `labels_df` (doc_id, toxic).

    Sampling is hash-based and therefore deterministic. The sample holds whole texts, is capped at
    `max_rows` and `max_bytes` with half of each limit per class, and is reweighted to the class
    prior. Null IDs and labels are ignored, a document with conflicting labels is treated as toxic,
    and identical texts are deduplicated. If either class has no texts, the model falls back to the
    prior: the fraction of toxic labels, or 0 if there are no labels.
    """
    labeled_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labeled_df = materialize(
        labeled_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    prior = labeled_df.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    sample = _sample_training_docs(docs_df, labeled_df, max_rows // 2, max_bytes // 2)
    model = fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prior, seed
    )
    del sample
    _release_memory()
    return model


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` for each full text, replacing any existing column of that name.

    The score depends only on the text. Null texts and texts with no words score 0. Every input row,
    including duplicates, produces one output row.
    """
    return with_computed_columns(
        docs_df, [utf8(text_col)], lambda texts: [model.scores(texts)], "score double"
    )


def remove_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows of `docs_df` whose `text` scores below `threshold`, unchanged."""
    scored_df = score_toxicity(docs_df.select(pack_row(), "text"), model)
    return scored_df.where(col("score") < threshold).select("row.*")


def _release_memory() -> None:
    """Release freed memory to the OS; the allocators would otherwise retain it until exit."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _sample_training_docs(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_class: int, bytes_per_class: int
) -> pa.Table:
    def limit_per_class(df: DataFrame) -> DataFrame:
        toxic_df, clean_df = (
            df.where(condition).orderBy("rank") for condition in ("toxic", "not toxic")
        )
        return toxic_df.limit(rows_per_class).union(clean_df.limit(rows_per_class))

    ids_df = limit_per_class(labels_df.withColumn("rank", xxhash64("doc_id"))).drop(
        "rank"
    )
    texts_df = docs_df.select("doc_id", utf8("text").alias("text")).join(
        broadcast(ids_df), "doc_id"
    )
    texts_df = texts_df.where(octet_length("text") <= bytes_per_class).groupBy("text")
    texts_df = texts_df.agg(
        F.max("toxic").alias("toxic"), xxhash64("text").alias("rank")
    )
    texts_df = materialize(texts_df, "training-texts")

    sizes_df = texts_df.select("toxic", "rank", octet_length("text").alias("size"))
    sizes_df = limit_per_class(sizes_df).toPandas().sort_values("rank")
    within_budget_df = sizes_df[
        sizes_df.groupby("toxic")["size"].cumsum() <= bytes_per_class
    ]
    is_sampled = lit(False)
    for label, max_rank in within_budget_df.groupby("toxic")["rank"].max().items():
        is_sampled |= (col("toxic") == bool(label)) & (col("rank") <= int(max_rank))
    return texts_df.where(is_sampled).toArrow().sort_by("rank")


def fit(
    texts: pa.Array, is_toxic: np.ndarray, prior: float, seed: int = 0
) -> ToxicityModel:
    """Train on in-memory texts, where `prior` is the fraction of toxic texts in the population.

    Labels apply to documents, not windows, so each round trains on every document's top-k windows
    under the current weights. The first round ranks windows by their evidence instead.
    """
    encoded = _read(texts)
    has_words = np.diff(encoded.offsets) > 0
    ids_by_class = [
        np.flatnonzero(has_words & (is_toxic == label)) for label in (False, True)
    ]
    if not all(map(len, ids_by_class)):
        return ToxicityModel(prior)

    # To avoid target leakage through the counts, each word has a leave-one-out variant per class.
    lookups, clean_evidence, toxic_evidence = zip(*_compute_evidence(encoded, is_toxic))
    evidence = np.hstack([clean_evidence, toxic_evidence])
    embedding_ids = np.tile(_embedding_indices(encoded.features), 2)
    vocab_offsets = (is_toxic * encoded.features.shape[1]).astype(np.int32)
    windows, text_ids = _build_windows(
        encoded.codes + np.repeat(vocab_offsets, np.diff(encoded.offsets)),
        encoded.offsets,
    )

    rng = np.random.default_rng(seed)
    embeddings = np.zeros(_EMBEDDING_SHAPE, np.float32)
    weights = gru.init_weights(
        1 + _NUM_FEATURES + embeddings.shape[1], _HIDDEN_UNITS, rng
    )
    optimizer = gru.Adam(weights)
    sample_weights = np.repeat([1 - prior, prior], _DOCS_PER_CLASS) / _DOCS_PER_CLASS
    for round_index in range(_ROUNDS):
        if round_index:
            window_scores = _compute_logits(
                weights,
                _build_input_vectors(evidence, embedding_ids, embeddings),
                windows,
            )
        else:
            word_scores = np.append((evidence**2).sum(0), np.float32(0))
            window_scores = reduce(np.maximum, (word_scores[row] for row in windows))
        top_indices = _top_window_indices(window_scores, text_ids)
        top_offsets = np.searchsorted(text_ids[top_indices], np.arange(len(texts) + 1))
        for _ in range(_STEPS_PER_ROUND):
            batch = np.concatenate(
                [rng.choice(ids, _DOCS_PER_CLASS) for ids in ids_by_class]
            )
            sizes = np.diff(top_offsets)[batch]
            batch_windows = windows[
                :, top_indices[arrays.concat_ranges(top_offsets[batch], sizes)]
            ]
            word_ids = batch_windows[batch_windows >= 0]
            indices = np.where(
                batch_windows >= 0,
                np.cumsum(batch_windows >= 0).reshape(batch_windows.shape) - 1,
                -1,
            )
            vectors = _build_input_vectors(
                evidence[:, word_ids], embedding_ids[:, word_ids], embeddings
            )
            logits, cache = gru.forward(
                weights, vectors[indices].swapaxes(1, 2), remember=True
            )

            mean_logits = (
                np.add.reduceat(logits, arrays.sizes_to_offsets(sizes)[:-1]) / sizes
            )
            errors = (
                (gru.sigmoid(mean_logits) - is_toxic[batch]) * sample_weights / sizes
            )
            logit_grads = np.repeat(errors, sizes).astype(np.float32)
            weight_grads, input_grads = gru.backward(weights, cache, logit_grads)
            optimizer.step(weight_grads, _RATE * (1 - round_index / _ROUNDS))
            embedding_grads = input_grads.swapaxes(1, 2)[
                batch_windows >= 0, 1 + _NUM_FEATURES :
            ]
            np.subtract.at(
                embeddings,
                embedding_ids[:, word_ids],
                _EMBEDDING_RATE * embedding_grads,
            )
    return ToxicityModel(prior, weights, embeddings, lookups)


def _read(texts: pa.Array) -> _EncodedTexts:
    codes = [np.empty(0, np.int32)]
    counts = [np.empty(0, int)]
    features = np.empty((_NUM_FEATURES, 0), np.uint64)
    for chunk in arrays.iter_chunk_slices(np.diff(arrays.pack_texts(texts)[1]), 2**20):
        words = arrays.split_words(texts[chunk], arrays.NOT_ALPHANUMERIC)
        vocab_size = features.shape[1]
        word_ids = pd.factorize(np.append(features[0], words.hashes))[0][vocab_size:]
        new_indices = np.flatnonzero(
            (word_ids >= vocab_size) & ~pd.Index(word_ids).duplicated()
        )
        starts, sizes, uint64_view = (
            words.starts[new_indices],
            words.sizes[new_indices],
            arrays.sliding_uint64(words.data),
        )
        ngrams = [
            uint64_view[starts] & arrays.LOW_BYTE_MASKS[np.minimum(sizes, n)]
            for n in _PREFIX_BYTES
        ]
        suffix_sizes = np.minimum(sizes, _SUFFIX_BYTES)
        ngrams.append(
            uint64_view[starts + sizes - suffix_sizes]
            & arrays.LOW_BYTE_MASKS[suffix_sizes]
        )
        features = np.hstack(
            [features, [words.hashes[new_indices], *map(arrays.mix, ngrams)]]
        )
        codes.append(word_ids.astype(np.int32))
        counts.append(np.diff(words.offsets))
    return _EncodedTexts(
        np.concatenate(codes), arrays.sizes_to_offsets(np.concatenate(counts)), features
    )


def _compute_evidence(encoded: _EncodedTexts, is_toxic: np.ndarray) -> Iterator[tuple]:
    """Yield an evidence lookup by hash and two leave-one-out arrays for each feature type.

    The arrays hold per-word evidence with one clean or one toxic text left out, respectively.
    Evidence is the log-likelihood ratio of a feature being informative rather than neutral, given
    its document frequency in toxic and in clean texts.
    """
    sizes = np.diff(encoded.offsets)
    toxic_fraction = sizes[is_toxic].sum() / sizes.sum()
    clean_log_ratio = -np.log(1 + toxic_fraction * (_INFORMATIVE_ODDS - 1))
    toxic_log_ratio = clean_log_ratio + np.log(_INFORMATIVE_ODDS)
    text_log_ratios = np.where(is_toxic, toxic_log_ratio, clean_log_ratio)

    def normalize(log_ratios: np.ndarray) -> np.ndarray:
        return (2 * np.clip(log_ratios / _MAX_EVIDENCE, 0, 1)).astype(np.float32)

    for features in encoded.features:
        feature_ids, hashes = pd.factorize(features)
        totals = np.zeros(len(hashes))
        for chunk in arrays.iter_chunk_slices(sizes, _WORDS_PER_BATCH):
            codes = encoded.codes[
                encoded.offsets[chunk.start] : encoded.offsets[chunk.stop]
            ]
            text_ids = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
            pair_feature_ids, pair_text_ids = np.divmod(
                pd.unique(feature_ids[codes] * len(sizes) + text_ids), len(sizes)
            )
            np.add.at(totals, pair_feature_ids, text_log_ratios[pair_text_ids])
        lookup = pd.Series(normalize(totals[totals > 0]), hashes[totals > 0])
        yield lookup, normalize(totals - clean_log_ratio)[feature_ids], normalize(
            totals - toxic_log_ratio
        )[feature_ids]


def _embedding_indices(features: np.ndarray) -> np.ndarray:
    return (features % np.uint64(_EMBEDDING_SHAPE[0])).astype(np.uint16)


def _build_input_vectors(
    evidence: np.ndarray, embedding_ids: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Build one input vector per word, plus a final all-zero row for padding."""
    vectors = np.zeros(
        (embedding_ids.shape[1] + 1, 1 + _NUM_FEATURES + embeddings.shape[1]),
        np.float32,
    )
    vectors[:-1, 0] = 1
    vectors[:-1, 1 : 1 + _NUM_FEATURES] = evidence.T
    vectors[:-1, 1 + _NUM_FEATURES :] = sum(
        embeddings.take(ids, axis=0) for ids in embedding_ids
    )
    return vectors


def _build_windows(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows over `codes` as columns padded with -1, and each window's text ID."""
    sizes = np.diff(offsets)
    counts = -(-sizes // _STRIDE) + (sizes > 0)
    text_ids = np.repeat(np.arange(len(sizes)), counts)
    # The first and last windows extend half a window past the text, so each word is in exactly two.
    starts = offsets[text_ids] + _STRIDE * arrays.concat_ranges(
        np.full(len(sizes), -1), counts
    )
    low = offsets[text_ids]
    high = offsets[text_ids + 1]
    padded = np.append(codes, np.int32(-1))
    windows = np.empty((WINDOW_WORDS, len(starts)), np.int32)
    for shift in range(WINDOW_WORDS):
        indices = starts + shift
        windows[shift] = padded[
            np.where((low <= indices) & (indices < high), indices, -1)
        ]
    return windows, text_ids


def _compute_logits(
    weights: gru.Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = np.empty(windows.shape[1], np.float32)
    for start in range(0, len(logits), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        logits[batch], _ = gru.forward(
            weights, vectors.take(windows[:, batch], 0).swapaxes(1, 2)
        )
    return logits


def _top_window_indices(logits: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return indices of each text's `TOP_K_WINDOWS` highest-scoring windows, grouped by text."""
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    return np.lexsort((-logits, text_ids))[ranks < TOP_K_WINDOWS]
