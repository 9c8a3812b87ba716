from random import Random

import pytest

from skyledger.llm.decontamination import find_contamination, remove_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    prose,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    text: str | None, items
) -> tuple[int, list[int], list[str]]:
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = alphanumeric_words(item)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def generate_contaminated_corpus() -> tuple[list, list]:
    random = Random(9)
    items = list(
        enumerate(prose(random, size) for size in (40, 25, 11, 10, 9, 4, 2, 30, 30, 3))
    )
    items += [
        items[1],
        (None, prose(random, 12)),
        *enumerate([items[0][1], None, "?!", "X"], 10),
    ]
    texts = [*EDGE_CASE_TEXTS, prose(random, 40_000) + " " + items[0][1].upper()]
    for _, item in items[:13] * 6:
        words = item.split()
        start = random.randrange(max(len(words) - 8, 1))
        passage = random.choice([" ", ", ", "-\n"]).join(
            words[start:][: random.randint(8, 14)]
        )
        texts.append(
            f"{prose(random, random.randrange(3))} {passage} {prose(random, 1)} {passage}"
        )
    # N-grams must not cross document boundaries.
    item_words = items[3][1].split()
    texts += [" ".join(item_words[:5]), " ".join(item_words[5:])]
    return [*enumerate(texts), (None, items[2][1]), (None, items[2][1])], items


@pytest.mark.parametrize("broadcast_bytes", [2**20, 700])
def test_hits_match_brute_force(spark, broadcast_bytes):
    rows, items = generate_contaminated_corpus()
    docs_df = add_conflicting_columns(
        table(spark, rows), "hit_spans", "item_ids"
    ).coalesce(1)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            row.text, items
        )
        assert row.n_hit == len(hit_positions)
        assert not {span.start for span in row.hit_spans} & {
            span.end for span in row.hit_spans
        }


def test_removes_only_contaminated_rows(spark):
    rows, items = generate_contaminated_corpus()
    docs_df = add_conflicting_columns(table(spark, rows), "n_hit")
    clean_df = remove_contaminated(docs_df, table(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    expected = [
        (doc_id, text)
        for doc_id, text in rows
        if not brute_force_contamination(text, items)[1]
    ]
    assert [row[:2] for row in clean_df.collect()] == expected


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "a b")])
    benchmark_df = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs_df, benchmark_df.limit(0)).first()[2:] == (
        2,
        0,
        [],
        [],
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_shuffle_join_matches_broadcast_on_skewed_data(spark):
    random = Random(21)
    passage = prose(random, 14)
    items = [(n, f"{passage} {prose(random, n % 7)}") for n in range(40)]
    benchmark_df = table(spark, [*items, (None, "no id"), (40, None)], ITEMS_SCHEMA)
    texts = [f"{prose(random, 9)} {passage} {prose(random, 9)}" for _ in range(450)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *[(None, f"No id, {items[6][1]}")] * 450,
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows).repartition(5), "salt", "hash", "item_ids"
    )
    broadcast_df, shuffled_df = (
        find_contamination(docs_df, benchmark_df, broadcast_bytes=threshold)
        for threshold in (2**20, 0)
    )
    assert shuffled_df.dtypes == broadcast_df.dtypes
    assert sorted(map(repr, shuffled_df.collect())) == sorted(
        map(repr, broadcast_df.collect())
    )
    assert broadcast_df.filter("size(item_ids) = 40").count() == 900


@pytest.mark.parametrize(
    "rows, item", [([], "some words"), ([(1, "some words")], "...")]
)
def test_shuffle_join_finds_no_hits_when_either_side_has_no_words(spark, rows, item):
    benchmark_df = table(spark, [(1, item)], ITEMS_SCHEMA)
    result_df = find_contamination(table(spark, rows), benchmark_df, broadcast_bytes=0)
    assert [row[2:] for row in result_df.collect()] == [(2, 0, [], [])] * len(rows)
