import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyledger.llm.repeats import bytes_outside, find_repeats, remove_repeats
from skyledger.llm.suffixes import multikey_quicksort
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    perturb_words,
    table,
    add_conflicting_columns,
)


def brute_force_repeated_spans(texts, length: int = 200) -> list[tuple[list, bytes]]:
    """Return the repeated spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(d[n : n + length]) for n in range(len(d) - length + 1)] for d in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for data, doc_hashes in zip(encoded, window_hashes):
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_equals_brute_force(spark, texts, length: int = 200, **options):
    docs_df = add_conflicting_columns(table(spark, enumerate(texts)), "repeated_spans")
    spans_col = col("repeated_spans")
    result_df = find_repeats(docs_df, length, **options)
    result_df = result_df.select("doc_id", spans_col, bytes_outside("text", spans_col))
    actual = [
        (list(map(tuple, spans)), bytes(remaining_bytes))
        for _, spans, remaining_bytes in sorted(result_df.collect())
    ]
    assert actual == brute_force_repeated_spans(texts, length)


def test_multikey_quicksort_sorts_rows_with_many_ties():
    keys = np.random.default_rng(0).integers(3, size=(3000, 6)).astype(
        np.uint64
    ) << np.uint64(62)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_duplicate_texts_passages_and_runs_match_brute_force(spark):
    random = Random(16)
    text = prose(random, 400)
    passage = prose(random, 60)
    boilerplate = prose(random, 22)
    at_threshold, below_threshold = (
        "".join(random.choices("abcdef", k=size)) for size in (200, 199)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[prose(random, 50)] * 250,
        *(perturb_words(random, text, n) for n in (0, 1, 5, 20)),
        *(f"{prose(random, n)} {passage} {prose(random, 30 - n)}" for n in range(30)),
        *(f"{prose(random, 20)} {boilerplate} {prose(random, 20)}" for _ in range(250)),
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        *("z" * 200, "y" * 201, "\0" * 300 + "é", "la " * 100_000, below_threshold),
        prose(random, 30_000)
        + (repeated_passage := prose(random, 50))
        + prose(random, 100)
        + repeated_passage,
        # Matches must not cross document boundaries.
        *(text[:150], text[150:300]),
    ]
    assert_equals_brute_force(spark, texts)


@pytest.mark.parametrize("length", [8, 13, 24])
def test_dense_repeats_match_brute_force_with_small_chunks_and_ranges(spark, length):
    random = Random(length)
    fragments = ["a", "b", "é", "\0"] if length < 20 else ["aaaa", "ab", "bba", "é"]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(150))) for _ in range(60)
    ]
    assert_equals_brute_force(spark, texts, length, piece_bytes=40, range_suffixes=100)


def test_remove_repeats_preserves_valid_utf8_and_drops_only_emptied_rows(spark):
    passage = prose(Random(17), 60)
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    rows = [(1, f"aé{passage}éb"), (None, f"c©{passage}èd"), (3, f" {passage}")]
    rows += [(4, None), (5, " ")]
    docs_df = add_conflicting_columns(table(spark, rows), "rest", "repeated_spans")
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert {row[:2] for row in result_df.collect()} == {
        (1, "ab"),
        (None, "cd"),
        (4, None),
        (5, " "),
    }


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(table(spark, [])).collect() == []
