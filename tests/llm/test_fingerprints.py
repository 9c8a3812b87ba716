from collections import Counter
from itertools import combinations
from random import Random
from statistics import mean
from time import process_time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.llm.edits import (
    each_within_edit_distance,
    edit_distance,
    within_edit_distance,
)
from skyledger.llm.fingerprints import (
    compare_texts,
    edit_distance_groups,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    perturb_words,
    table,
    add_conflicting_columns,
)


def add_typos(random: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = random.randrange(len(text))
        replacement, num_deleted = random.choice([("x", 0), ("x", 1), ("", 1)])
        text = text[:position] + replacement + text[position + num_deleted :]
    return text


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "é", "one long piece "]), max_size=14
).map("".join)


@settings(deadline=None, database=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_distance_check_is_exact_at_threshold(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edit_distance(left, right, distance)
    assert not within_edit_distance(left, right, distance - 1)


@settings(deadline=None, database=None)
@given(
    TEXT_STRATEGY, st.lists(TEXT_STRATEGY, max_size=9), st.sampled_from(["", "ab" * 35])
)
def test_batch_distance_check_is_exact_at_threshold(text, candidates, padding):
    distances = np.array(
        [reference_edit_distance(text, candidate) for candidate in candidates]
    )
    text, *candidates = (padding + body + padding for body in (text, *candidates))
    assert each_within_edit_distance(text, candidates, distances).all()
    assert not each_within_edit_distance(text, candidates, distances - 1).any()


def test_batch_distance_check_is_exact_at_threshold_for_long_texts():
    random = Random(11)
    # The texts and edits are synthetic.
    for num_words in (30, 70, 200, 600) * 5:
        text = prose(random, num_words)
        offset = random.randrange(len(text))
        candidates = [
            add_typos(random, text, num_edits)
            for num_edits in (1, num_words // 4, num_words)
        ]
        candidates += [
            text[offset:],
            text[:offset],
            text[offset:] + text[:offset],
            prose(random, num_words),
            "",
        ]
        candidates += [
            prose(random, 40) + candidates[1],
            candidates[1] + prose(random, 40),
        ]
        distances = np.array(
            [edit_distance(text, candidate) for candidate in candidates]
        )
        assert each_within_edit_distance(text, candidates, distances).all()
        assert not each_within_edit_distance(text, candidates, distances - 1).any()


def test_batch_distance_check_exits_early_for_texts_sharing_only_one_line():
    random = Random(12)
    shared_line = prose(random, 15)
    text, *candidates = (
        shared_line.join(prose(random, 1000) for _ in range(3)) for _ in range(31)
    )
    thresholds = np.array(
        [max(len(text), len(candidate)) // 5 for candidate in candidates]
    )

    start_time = process_time()
    assert edit_distance(text, candidates[0]) > thresholds[0]
    baseline_seconds = process_time() - start_time
    start_time = process_time()
    assert not each_within_edit_distance(text, candidates, thresholds).any()
    assert process_time() - start_time < len(candidates) * baseline_seconds / 4


def test_fingerprint_depends_only_on_full_text(spark):
    random = Random(6)
    long_prefix = prose(random, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_prefix + prose(random, 9000),
        long_prefix + prose(random, 9000),
    ]
    unrelated_texts = [prose(random, 90) for _ in range(100)]

    def compute_fingerprints(batch: list) -> list[str]:
        docs_df = add_conflicting_columns(
            table(spark, [(None, text) for text in batch]), "fingerprint"
        )
        return [
            row.fingerprint for row in with_fingerprints(docs_df.coalesce(1)).collect()
        ]

    baseline = compute_fingerprints(texts)
    assert (
        compute_fingerprints(unrelated_texts + texts + texts)[len(unrelated_texts) :]
        == baseline + baseline
    )
    assert baseline[:2] == ["", ""]
    assert len(set(baseline)) == len(texts) - 1
    assert max(map(len, baseline)) < 600
    assert compute_fingerprints([]) == []


def test_similarity_decreases_with_more_edits(spark):
    random = Random(7)
    texts = [prose(random, 300) for _ in range(80)]
    rows = [
        (t, *(add_typos(random, t, n) for n in (0, 1, 25)), prose(random, 300))
        for t in texts
    ]
    names = ["same", "few", "many", "other"]
    pairs_df = table(
        spark, rows, ", ".join(f"{name} string" for name in ["text", *names])
    )
    actual = compare_texts(
        pairs_df, col("text"), **{name: col(name) for name in names}
    ).collect()
    identical, few_edits, many_edits, unrelated = (
        mean(row[f"near_{name}"] for row in actual) for name in names
    )
    assert 1 == identical > few_edits > 0.85 > many_edits > 0.25 > 0.12 > unrelated >= 0


def test_empty_texts_match_only_other_empty_texts(spark):
    pairs_df = table(
        spark, [(None, ""), ("", "word"), ("word", None)], "text string, other string"
    )
    actual = compare_texts(pairs_df, col("text"), other=col("other")).collect()
    assert [row.near_other for row in actual] == [1, 0, 0]


def test_groups_near_duplicates_without_false_positives(spark):
    random = Random(8)
    boilerplate = prose(random, 40)
    originals = [
        f"{boilerplate} {prose(random, random.randint(60, 500))}" for _ in range(100)
    ]
    source_ids = {n: n % 100 for n in range(300)} | {n: 0 for n in range(300, 500)}
    rows = [
        (n, add_typos(random, originals[source_id], 3 * (n >= 100)))
        for n, source_id in source_ids.items()
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (502, "x"),
        (502, "x"),
        (None, "x"),
        (None, "no id"),
    ]
    actual = edit_distance_groups(
        add_conflicting_columns(table(spark, rows + edge_cases)), block_bytes=50_000
    ).collect()

    duplicates = [row for row in actual if row.doc_id in source_ids]
    assert len(duplicates) == len(rows)
    assert all(source_ids[row.group_id] == source_ids[row.doc_id] for row in duplicates)
    assert (
        mean(row.group_id < 100 for row in duplicates if 100 <= row.doc_id < 300) >= 0.9
    )
    assert mean(row.group_id == 0 for row in duplicates if row.doc_id >= 300) >= 0.95
    edge_case_counts = Counter(
        (row.doc_id, row.group_id) for row in actual if row.doc_id not in source_ids
    )
    assert edge_case_counts == {
        (500, 500): 1,
        (501, 500): 1,
        (502, 502): 2,
        (None, 502): 1,
        (None, None): 1,
    }


def test_detects_reworded_and_shifted_duplicates_within_threshold(spark):
    random = Random(9)
    # The texts and edits are synthetic.
    # Each scenario is (word count, changed word count, prepended header word count).
    scenarios = [
        (200, 8, 0),
        (200, 34, 0),
        (200, 0, 8),
        (200, 0, 42),
        (200, 16, 20),
        (12, 1, 1),
    ]
    pairs = []
    for scenario in scenarios * 40:
        num_words, num_changes, num_header_words = scenario
        text = prose(random, num_words)
        variant = f"{prose(random, num_header_words)}\n{perturb_words(random, text, num_changes)}".lstrip()
        pairs.append((scenario, text, variant))
    rows = enumerate(text for _, *texts in pairs for text in texts)
    groups = {
        row.doc_id: row.group_id
        for row in edit_distance_groups(table(spark, rows)).collect()
    }

    hits_by_scenario = {scenario: [] for scenario in scenarios}
    for index, (scenario, text, variant) in enumerate(pairs):
        assert groups[2 * index] == 2 * index
        if edit_distance(text, variant) <= max(len(text), len(variant)) // 5:
            hits_by_scenario[scenario].append(groups[2 * index + 1] == 2 * index)
        else:
            assert groups[2 * index + 1] == 2 * index + 1
    recalls = {scenario: mean(hits) for scenario, hits in hits_by_scenario.items()}
    assert min(recalls.values()) >= 0.9, recalls


def test_groups_match_brute_force_for_texts_with_shared_passage(spark):
    random = Random(10)
    passage = prose(random, 60)
    texts = [f"{prose(random, random.randint(5, 35))} {passage}" for _ in range(70)]
    expected = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(texts), 2):
        if edit_distance(left, right) <= max(len(left), len(right)) // 5:
            merged_groups = expected[left_id], expected[right_id]
            expected = [
                min(merged_groups) if group in merged_groups else group
                for group in expected
            ]
    assert 1 < len(set(expected)) < len(texts)

    actual = edit_distance_groups(
        table(spark, enumerate(texts)), block_bytes=10_000
    ).collect()
    assert {row.doc_id: row.group_id for row in actual} == dict(enumerate(expected))


def test_empty_input_returns_no_groups(spark):
    assert edit_distance_groups(table(spark, [])).collect() == []
