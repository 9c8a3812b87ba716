from random import Random

import pytest

from skyledger.llm.licenses import scan_licenses
from skyledger.llm.notices import FAMILIES, NOTICES, Notice
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    prose,
    table,
    add_conflicting_columns,
)

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force_license_matches(text: str | None) -> list[tuple[int, str]]:
    words = alphanumeric_words(text)
    return [
        (start, label)
        for start in range(len(words))
        for name, label in LICENSE_LABELS.items()
        if words[start : start + name.count(" ") + 1] == name.split()
    ]


def run_license_scan(spark, texts, *scan_args) -> list:
    docs_df = add_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "licenses", "terms"
    )
    return scan_licenses(docs_df.coalesce(1), *scan_args).collect()


def test_finds_all_license_family_mentions(spark):
    random = Random(18)
    words = "GNU/general-public/License/cc/BY/mit/apache/license,/é/gnu general public".split(
        "/"
    )
    texts = [
        " ".join(random.choices(words, k=random.randrange(30))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "under the MIT",
        "license",
        prose(random, 200_000) + " CC\nby",
        "cc by",
    ]
    actual = run_license_scan(spark, texts + texts[:5])
    assert len(actual) == len(texts) + 5
    for row in actual:
        family_matches = [
            (m.word, m.label) for m in row.licenses if m.notice < len(FAMILIES)
        ]
        assert family_matches == brute_force_license_matches(row.text)
        assert row.n_words == len(alphanumeric_words(row.text))


def test_exact_notice_text_gets_full_score(spark):
    actual = run_license_scan(
        spark, [f"some words {notice.wording} more" for notice in NOTICES]
    )
    for notice_index, row in enumerate(actual):
        assert [
            match.score for match in row.licenses if match.notice == notice_index
        ] == [1]


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    # Synthetic license notice.
    notice = Notice(
        "tea", "you may [brew and pour] this text for any guest [free of charge]", 0.7
    )
    texts = [
        "You may brew and pour this very fine text for a guest free of charge.",
        "You may brew or pour this text for any guest free of charge.",
        "You may brew and pour this text for any guest charge of free.",
        "You may brew and pour this text for any guest one two three four five free of charge.",
        "brew and pour 1 2 3 4 5 free of charge",
    ]
    (match,), *other_results = (
        row.licenses for row in run_license_scan(spark, texts, [notice])
    )
    assert match.word == 2 and 0.7 <= match.score < 1
    assert other_results == [[]] * 4


def test_handles_empty_input_and_rejects_notice_without_key_phrases(spark):
    assert run_license_scan(spark, []) == []
    with pytest.raises(ValueError, match="key phrases"):
        run_license_scan(spark, [], [Notice("vague", "no brackets")])
