"""Validate report queries on the sample tables against brute-force results or held-out labels."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm import bpe, queries
from tests.llm import (
    test_bpe,
    test_decontamination,
    test_jaccard,
    test_licenses,
    test_repeats,
    test_warc,
)
from tests.llm.corpus import alphanumeric_words


def read_sorted_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def docs(small_data) -> list[tuple]:
    return read_sorted_rows(small_data, "documents", "doc_id", "text")


def test_shards_are_balanced_and_colocate_duplicates(spark, small_data, docs):
    actual = sorted(queries.document_shards(spark, small_data).collect())
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for n, text in docs
    ]
    assert [row[:4] for row in actual] == expected
    shards = defaultdict(list)
    for row in actual:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(16))
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(
        {text for _, text in docs}
    )
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert sum(row[1] for row in rows) <= 1.05 * sum(row[1] for row in actual) / 16


def test_token_digests(spark, small_data, docs):
    tokenizer = Tokenizer.from_file(
        str(test_bpe.get_tokenizer_path(bpe.DEFAULT_VOCABULARY))
    )
    encoded = {
        n: tokenizer.encode(text, add_special_tokens=False).ids for n, text in docs
    }
    assert sorted(queries.token_round_trip(spark, small_data).collect()) == [
        (
            n,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, False)),
        )
        for n, ids in encoded.items()
    ]


def test_near_duplicate_groups(spark, small_data, docs):
    actual = queries.near_duplicate_groups(spark, small_data).collect()
    assert Counter(map(tuple, actual)) == test_jaccard.brute_force_near_duplicates(docs)


def test_benchmark_overlap(spark, small_data, docs):
    items = read_sorted_rows(small_data, "benchmark", "item_id", "text")
    hits = {
        n: test_decontamination.brute_force_contamination(text, items)
        for n, text in docs
    }
    assert sorted(queries.benchmark_overlap(spark, small_data).collect()) == [
        (
            n,
            num_words,
            len(hit_positions),
            len(ids),
            digest(",".join(ids)),
            bool(hit_positions),
        )
        for n, (num_words, hit_positions, ids) in hits.items()
    ]


def test_archive_round_trip(spark, small_data):
    pages = read_sorted_rows(small_data, "pages", "page_id", "url", "html")
    actual = queries.archive_round_trip(spark, small_data).collect()
    assert Counter(map(tuple, actual)) == test_warc.brute_force(pages)


def test_toxicity_on_held_out_labels(spark, large_data):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_data).collect()
    }
    assert len(predictions) == len(read_sorted_rows(large_data, "documents", "doc_id"))
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_sorted_rows(large_data, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predictions[n].predicted)
        for n, toxic in labels
        if predictions[n].held_out
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_repeated_passages(spark, small_data, docs):
    expected = test_repeats.brute_force_repeated_spans([text for _, text in docs])
    assert sorted(queries.repeated_passages(spark, small_data).collect()) == [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            digest(remaining_bytes),
        )
        for (n, text), (spans, remaining_bytes) in zip(docs, expected)
    ]


def test_license_labels(spark, small_data, docs):
    actual = sorted(queries.license_labels(spark, small_data).collect())
    for (doc_id, text), row in zip(docs, actual, strict=True):
        matches = dict(test_licenses.brute_force_license_matches(text))
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert row[:6] == (
            doc_id,
            len(alphanumeric_words(text)),
            len(matches),
            *position_bounds,
            labels,
        )
        assert set(matches.values()) <= set(row.labels.split(","))
        assert ("gpl-3.0" in row.labels) == (
            "General Public License, version 3" in text
        )
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
