"""Tests for reading and writing WARC archives, using synthetic pages and nested records."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from skyledger.llm.warc import UNREADABLE, read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block: bytes, content_length: int | None = None) -> bytes:
    size = len(block) if content_length is None else content_length
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % size
    return header + block + b"\r\n\r\n"


def brute_force(pages, min_dedup_bytes: int = 0) -> Counter:
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = {
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        } - {None}
        original_id = (
            min(matching_ids, default=None)
            if len(payload) >= min_dedup_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *type_and_ref] += 1
    return expected


def summary(records) -> Counter:
    def get_int_header(row, field: str) -> int | None:
        return int(row.headers[field]) if field in row.headers else None

    return Counter(
        (
            get_int_header(row, "warc-page-id"),
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            get_int_header(row, "warc-refers-to-page-id"),
        )
        for row in records
    )


@pytest.mark.parametrize("compress, least_bytes", [(True, 0), (False, 2)])
def test_pages_round_trip_across_files_and_byte_ranges(
    spark, tmp_path, compress, least_bytes
):
    random = Random(11)
    nested = (record(b"inner") * 3).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        nested,
        prose(random, 30_000),
        *["<p>busy</p>"] * 250,
    ]
    pages = [(900 - n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    pages += [(None, None, "x"), (None, "a b\r\nWARC-Type: é", "only")]
    pages += [(1, "u" * 9000, "twice")] * 2
    path = str(tmp_path / "a 100% archive")
    pages_df = add_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "payload", "original"
    )
    write_archives(pages_df, path, compress, least_bytes, file_bytes=40_000)

    records = read_archives(spark, path, range_bytes=20_000).collect()
    assert summary(records) == brute_force(pages, least_bytes)
    responses = {
        r.headers["warc-record-id"]: r for r in records if r.record_type == "response"
    }
    assert {row.payload.decode() for row in responses.values()} == {
        p[2] or "" for p in pages
    }
    for row in records:
        if row.record_type == "revisit":
            assert (
                responses[row.headers["warc-refers-to"]].payload_digest
                == row.payload_digest
            )


@pytest.mark.parametrize("name", ["nested.warc", "nested.warc.gz"])
def test_records_nested_in_payloads_are_not_parsed_as_top_level(spark, tmp_path, name):
    def maybe_gzip(data: bytes) -> bytes:
        return gzip.compress(data, compresslevel=0) if name.endswith(".gz") else data

    # The second nested record ends at the same offset as its enclosing record, so parsing
    # from that false boundary continues into the real records.
    nested_payloads = [
        maybe_gzip(record(b"inner")) * 30,
        b"text " + record(b"tail")[:-4],
        record(b"", 10**12),
    ]
    blocks = [*nested_payloads, b"", *nested_payloads]
    (tmp_path / name).write_bytes(
        b"".join(maybe_gzip(record(block)) for block in blocks)
    )
    records = (
        read_archives(spark, str(tmp_path), range_bytes=500).orderBy("offset").collect()
    )
    assert [bytes(row.payload) for row in records] == blocks


def test_corrupt_record_is_reported_at_its_offset(spark, tmp_path):
    valid_record = record(b"whole")
    for name, data in {
        "cut": valid_record + valid_record[:-9],
        "junk": b"junk" + valid_record,
        "empty": b"",
    }.items():
        (tmp_path / f"{name}.warc").write_bytes(data)
    records = read_archives(spark, str(tmp_path)).collect()
    assert sorted(
        (Path(row.path).stem, row.offset, row.record_type) for row in records
    ) == [
        ("cut", 0, "resource"),
        ("cut", len(valid_record), UNREADABLE),
        ("junk", 0, UNREADABLE),
    ]


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, folder):
    write_archives(table(spark, [], PAGES_SCHEMA), folder.path)
    assert read_archives(spark, folder.path).collect() == []
    (folder / "used").mark("notes.txt")
    for existing_folder in (folder, folder / "used"):
        with pytest.raises(FileExistsError):
            write_archives(
                table(spark, [(1, "http://example.org", "x")], PAGES_SCHEMA),
                existing_folder.path,
            )
