import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import sizes_to_offsets
from skyledger.llm.divide_skip import InvertedIndex, merge_skip
from skyledger.llm.jaccard import jaccard_groups, remove_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    prose,
    perturb_words,
    table,
    add_conflicting_columns,
)


def extract_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def is_similar(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_near_duplicates(rows, percent: int = 80) -> Counter:
    shingle_sets = [extract_shingles(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if is_similar(left, right, percent):
                link_counts.update((i, j))
                if groups[i] is not groups[j]:
                    for member in (merged := groups[i] | groups[j]):
                        groups[member] = merged
    ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return Counter(
        (row[0], len(shingle_sets[n]), min(ids[n], default=None), link_counts[n])
        for n, row in enumerate(rows)
    )


def generate_near_duplicate_docs() -> list[tuple]:
    random = Random(3)
    boilerplate = prose(random, 30)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One two",
        "one\n TWO",
        "one two three",
        "a a a a a a a",
        "a a",
    ]
    for size in (20, 60, 150, 400, 30_000):
        original = prose(random, size)
        texts += [
            original,
            original,
            *(perturb_words(random, original, n) for n in (1, 1, 2, 4, 9)),
        ]
    variant = prose(random, 100)
    for _ in range(12):
        texts.append(variant := perturb_words(random, variant, 2))
    # Sharing 40 of 50 shingles meets the 80% threshold exactly; 39 falls below it.
    words = prose(random, 54).split()
    texts += [" ".join(words), " ".join(words[:44]), " ".join(words[11:])]
    texts += [
        f"{boilerplate} {prose(random, random.randint(1, 12))}" for _ in range(40)
    ]
    rows = list(zip(random.sample(range(-50, 950), len(texts)), texts))
    return [
        *rows,
        rows[30],
        (None, texts[30]),
        (None, "no id at all"),
        (rows[40][0], "same id"),
    ]


@pytest.mark.parametrize("percent", [80, 55])
def test_groups_and_link_counts_match_brute_force(spark, percent):
    docs_df = add_conflicting_columns(
        table(spark, generate_near_duplicate_docs()), "n_shingles", "shingles"
    )
    actual = jaccard_groups(docs_df, percent).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(
        generate_near_duplicate_docs(), percent
    )


def test_finds_all_links_in_large_groups_spanning_blocks(spark):
    random = Random(4)
    dense_base = prose(random, 150)
    sparse_base = prose(random, 150)
    texts = [
        perturb_words(random, dense_base, random.choice([1] * 8 + [2, 3, 6]))
        for _ in range(330)
    ]
    texts += [
        perturb_words(random, sparse_base, random.randint(1, 4)) for _ in range(150)
    ]
    rows = list(
        enumerate([*texts, *[texts[0]] * 250, *(prose(random, 40) for _ in range(50))])
    )
    actual = jaccard_groups(table(spark, rows), block_shingles=9000).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    random = Random(5)
    text = prose(random, 200)
    near_duplicate = perturb_words(random, text, 1)
    expected = [
        (2, near_duplicate),
        (5, None),
        (6, None),
        (7, ""),
        (None, "without an id"),
    ]
    docs_df = add_conflicting_columns(
        table(
            spark, [*expected, (2, near_duplicate), (3, text), (4, text), (None, text)]
        )
    )
    result_df = remove_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(table(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 20)), st.integers(1, 4))),
    st.integers(1, 9),
)
def test_merge_skip_returns_exactly_the_values_meeting_threshold(
    weighted_sets, threshold
):
    totals = Counter(
        value for values, weight in weighted_sets for value in [*values] * weight
    )
    posting_lists = [sorted(values) for values, _ in weighted_sets]
    weights = [weight for _, weight in weighted_sets]
    expected = sorted(item for item in totals.items() if item[1] >= threshold)
    assert list(merge_skip(posting_lists, weights, threshold)) == expected


@pytest.mark.parametrize("count", [1, 10, 120])
def test_inverted_index_search_matches_brute_force(count):
    random = Random(count)
    sets = [
        set(range(40)) ^ set(random.sample(range(70), random.randint(0, 9)))
        for _ in range(count)
    ]
    elements = np.array([element for members in sets for element in members])
    index = InvertedIndex(
        elements, sizes_to_offsets([len(members) for members in sets]), 80
    )
    for query, members in enumerate(sets):
        candidate_mask = np.arange(count) != query
        expected = [
            n
            for n in np.flatnonzero(candidate_mask)
            if is_similar(members, sets[n], 80)
        ]
        assert index.similar(query, candidate_mask).tolist() == expected
