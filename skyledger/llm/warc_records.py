"""Serialize and parse individual WARC records."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa

PAGE_ID_HEADER = "WARC-Page-ID"
ORIGINAL_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_MAX_MAGIC_BYTES = 10
_HEADER_FIELDS_PATTERN = re.compile(rb"(?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)*")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_MAX_LINE_BYTES = 2**24
_INITIAL_READ_BYTES = 4096


def build_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None,
    date: datetime,
    compress: bool,
) -> bytes:
    """Serialize a page as a response record, or as a revisit record if `original` is given."""
    digest = _digest(payload)
    timestamp = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)

    def build_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {timestamp}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(**original),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
            ORIGINAL_PAGE_ID_HEADER: original["page_id"],
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=1, mtime=0) if compress else record


class ByteRange:
    """A buffered byte range of an open archive. Records that extend past it are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._length = file.size()
        self._data = file.read_at(end - start + _MAX_MAGIC_BYTES, start)
        self._is_gzipped = bool(_GZIP_MAGIC.match(file.read_at(_MAX_MAGIC_BYTES, 0)))

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, next offset) for each well-formed candidate starting in this range."""
        for magic in (_GZIP_MAGIC if self._is_gzipped else _PLAIN_MAGIC).finditer(
            self._data
        ):
            offset = self._start + magic.start()
            if offset < self._end:
                size = (
                    self._inflate(offset)[1]
                    if self._is_gzipped
                    else self._plain_size(offset)
                )
                if size:
                    yield offset, offset + size

    def record_at(self, offset: int) -> dict:
        """Parse the headers and payload of the record at an offset returned by `links`."""
        if self._is_gzipped:
            return _parse_record(self._inflate(offset)[0])
        return _parse_record(self._read(offset, self._plain_size(offset)))

    def _read(self, offset: int, size: int) -> bytes:
        size = max(min(size, self._length - offset), 0)
        if not size or offset + size <= self._start + len(self._data):
            return self._data[offset - self._start : offset - self._start + size]
        return self._file.read_at(size, offset)

    def _plain_size(self, offset: int) -> int:
        """Return the size of the uncompressed record at `offset`, or 0 if it is invalid."""
        read_size = _INITIAL_READ_BYTES
        while True:
            buffer = self._read(offset, read_size)
            unparsed = buffer[
                _HEADER_FIELDS_PATTERN.match(buffer, _MAX_MAGIC_BYTES).end() :
            ]
            if (
                b"\n" in unparsed
                or len(buffer) < read_size
                or len(unparsed) > _MAX_LINE_BYTES
            ):
                break
            read_size *= 4
        size = _declared_size(buffer)
        is_terminated = size and self._read(offset + size - 4, 4) == _BLANK_LINE
        return size if is_terminated else 0

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the gzip member at `offset`.

        Returns (record, compressed size), or (b"", 0) if the member is not a valid record.
        """
        decompressor = zlib.decompressobj(wbits=31)
        record = b""
        bytes_read = 0
        while not decompressor.eof:
            chunk = self._read(
                offset + bytes_read, max(bytes_read, _INITIAL_READ_BYTES)
            )
            bytes_read += len(chunk)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return b"", 0
            if not chunk or (
                len(record) >= _MAX_MAGIC_BYTES and not _PLAIN_MAGIC.match(record)
            ):
                return b"", 0
        if not record or _declared_size(record) != len(record):
            return b"", 0
        return record, bytes_read - len(decompressor.unused_data)


def _declared_size(record: bytes) -> int:
    """Return the total record size implied by the header, or 0 if the header is malformed."""
    header_end = _HEADER_FIELDS_PATTERN.match(record, _MAX_MAGIC_BYTES).end()
    length_match = _CONTENT_LENGTH_PATTERN.search(record, 0, header_end)
    if not length_match or not record.startswith(b"\r\n", header_end):
        return 0
    return header_end + 2 + int(length_match[1]) + len(_BLANK_LINE)


def _parse_record(record: bytes) -> dict:
    warc_header, _, payload = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    http_header = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header + b"\r\n")
        size = int(length_match[1]) if length_match else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and other characters not allowed in a URI header field."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")
