"""Licence notice detection using a positional inverted index of rare terms.

The first pass computes the document frequency of each term in the notices. Each notice is then
indexed by its anchor term, the highest-IDF term in its key phrases. Every match must contain that
term, so the second pass looks up only anchor terms without losing recall. Each hit gives a
candidate start position for the notice; the remaining terms are matched by positional
intersection relative to that start, and the key phrases are checked for an exact match.

Documents are never shuffled; only one count per vocabulary term is collected to the driver.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from skyledger.llm import arrays
from skyledger.llm.arrays import NOT_ALPHANUMERIC, split_words
from skyledger.llm.frames import utf8, with_computed_columns
from skyledger.llm.notices import NOTICES, Notice

_RESULT_SCHEMA = """
    n_words bigint,
    licenses array<struct<notice: int, label: string, word: bigint, score: double>>
"""


class _Template(NamedTuple):
    """A notice encoded as term ids, with the position range of each key phrase."""

    number: int
    notice: Notice
    terms: np.ndarray
    key_phrases: list[range]


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    text: str = "text",
    slack: int = 4,
) -> DataFrame:
    """Add `n_words` and `licenses` to `docs`, replacing any existing columns with those names.

    `licenses` has one entry per match, ordered by position in the text. Each entry holds the
    `notice` index, its `label`, the zero-based `word` position of its first key phrase, and a
    `score` from 0 to 1: the fraction of the notice's IDF weight found within `slack` words of the
    expected position. Text is tokenised on ASCII punctuation, whitespace and control characters,
    and only A to Z are lowercased.

    Null or empty text has no words and no licences. Every input row, including duplicates, counts
    towards the IDF and produces one output row. Empty input returns an empty DataFrame.
    """
    vocabulary, templates = _build_templates(notices)
    weights = _compute_idf(docs.select(utf8(text).alias("text")), vocabulary)
    index: dict[int, list[tuple[_Template, int]]] = {}
    for template in templates:
        key_positions = np.concatenate(template.key_phrases)
        anchor_pos = int(key_positions[weights[template.terms[key_positions]].argmax()])
        index.setdefault(int(template.terms[anchor_pos]), []).append(
            (template, anchor_pos)
        )
    scan_batch = partial(_scan_texts, vocabulary, weights, index, slack)
    return with_computed_columns(docs, [utf8(text)], scan_batch, _RESULT_SCHEMA)


def _build_templates(notices: Sequence[Notice]) -> tuple[pd.Index, list[_Template]]:
    """Build a vocabulary of distinct word hashes and encode each notice as term ids."""
    tokenized = [
        split_words(pa.array(re.split(r"[\[\]]", notice.wording)), NOT_ALPHANUMERIC)
        for notice in notices
    ]
    vocabulary = pd.Index(
        sorted({word for words in tokenized for word in words.hashes}), "uint64"
    )
    templates = []
    for notice_idx, (notice, words) in enumerate(zip(notices, tokenized)):
        key_phrases = list(map(range, words.offsets[1:-1:2], words.offsets[2::2]))
        if not key_phrases or not all(key_phrases):
            raise ValueError(
                f"the notice {notice.label} needs key phrases in square brackets"
            )
        terms = vocabulary.get_indexer(words.hashes)
        templates.append(_Template(notice_idx, notice, terms, key_phrases))
    return vocabulary, templates


def _compute_idf(texts: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute the smoothed IDF of each `vocabulary` term across all texts."""
    sentinel_id = len(vocabulary)

    def get_distinct_terms(batch: pa.Array) -> list[pa.Array]:
        words = split_words(batch, NOT_ALPHANUMERIC)
        is_present = np.zeros((len(batch), sentinel_id + 1), bool)
        is_present[
            arrays.offsets_to_segment_ids(words.offsets),
            vocabulary.get_indexer(words.hashes),
        ] = True
        is_present[:, sentinel_id] = True
        return [
            arrays.to_list_array(
                arrays.sizes_to_offsets(is_present.sum(1)), is_present.nonzero()[1]
            )
        ]

    terms = with_computed_columns(
        texts, [col("text")], get_distinct_terms, "terms array<int>"
    )
    doc_freqs = dict(
        terms.select(explode("terms").alias("term")).groupBy("term").count().collect()
    )
    num_docs = doc_freqs.get(sentinel_id, 0)
    return np.array(
        [
            math.log((num_docs + 2) / (doc_freqs.get(i, 0) + 1))
            for i in range(sentinel_id)
        ]
    )


def _scan_texts(
    vocabulary: pd.Index, weights: np.ndarray, index: dict, slack: int, texts: pa.Array
) -> list:
    words = split_words(texts, NOT_ALPHANUMERIC)
    terms = vocabulary.get_indexer(words.hashes)
    anchor_hits = np.flatnonzero(np.isin(terms, list(index)))
    matches_by_doc = [[] for _ in range(len(texts))]
    for term in np.unique(terms[anchor_hits]).tolist():
        hits = anchor_hits[terms[anchor_hits] == term]
        for template, anchor_pos in index[term]:
            matches = _find_matches(
                template, anchor_pos, hits, terms, words.offsets, weights, slack
            )
            for doc_idx, word_pos, score in matches:
                matches_by_doc[doc_idx].append(
                    (template.number, template.notice.label, word_pos, score)
                )
    sorted_matches = [
        sorted(matches, key=lambda match: (match[2], match[0]))
        for matches in matches_by_doc
    ]
    return [np.diff(words.offsets), sorted_matches]


def _find_matches(
    template: _Template,
    anchor_pos: int,
    hits: np.ndarray,
    terms: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    slack: int,
) -> Iterator[tuple[int, int, float]]:
    """Return (document index, word position, score) for `template` matches anchored at `hits`."""
    doc_indices = np.searchsorted(offsets, hits, "right") - 1
    doc_starts = offsets[doc_indices, None]
    doc_ends = offsets[doc_indices + 1, None]
    shifts = np.array(sorted(range(-slack, slack + 1), key=abs))
    candidate_starts = (hits - anchor_pos)[:, None] + shifts

    def match_term(pos: int) -> np.ndarray:
        """Check, for each hit and shift, whether the document has the template's term at `pos`."""
        positions = candidate_starts + pos
        in_bounds = (doc_starts <= positions) & (positions < doc_ends)
        return in_bounds & (terms.take(positions, mode="clip") == template.terms[pos])

    normalized_weights = weights[template.terms] / weights[template.terms].sum()
    missing_weight = sum(
        weight * ~match_term(pos).any(1)
        for pos, weight in enumerate(normalized_weights)
    )
    scores = np.clip(1 - missing_weight, 0, 1)

    is_match, phrase_starts = scores >= template.notice.least_score, []
    for phrase in template.key_phrases:
        is_phrase_match = np.logical_and.reduce([match_term(pos) for pos in phrase])
        is_match &= (
            is_phrase_match[:, 0] if anchor_pos in phrase else is_phrase_match.any(1)
        )
        phrase_starts.append(
            hits - anchor_pos + phrase.start + shifts[is_phrase_match.argmax(1)]
        )
    columns = (doc_indices, phrase_starts[0] - offsets[doc_indices], scores)
    return zip(*(column[is_match].tolist() for column in columns))
