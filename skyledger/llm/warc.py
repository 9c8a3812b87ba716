"""Read and write web archives (WARC 1.1, ISO 28500), uncompressed or gzipped per record.

An archive has no index, and a payload may contain bytes that look like a record or even a whole
archive. To split one file across tasks, each task checks every candidate record in its byte range
and computes the offset of the next record. The actual records are those on the chain that starts
at byte 0. Pointer jumping resolves that chain, using arrays within a range and joins across ranges.
The number of join rounds is logarithmic in the number of ranges per file.

Tasks open files through PyArrow, so the files must be on a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm import arrays, warc_records
from skyledger.llm.frames import join_skewed, materialize, text_key, utf8
from skyledger.sources.files import Folder

RECORD_SCHEMA = """
    path string, offset bigint, record_type string, url string, headers map<string, string>,
    payload binary, payload_bytes bigint, payload_digest string
"""
UNREADABLE = "unreadable"

_CANDIDATE_SCHEMA = """
    path string, length bigint, start bigint, end bigint,
    offsets array<bigint>, successors array<bigint>, exits array<bigint>
"""
_BATCH_BYTES = 4 * 2**20


def write_archives(
    pages_df: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `pages_df` (page_id, url, html) to an empty or new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest `page_id`
    becomes a response record and the others become revisit records. Smaller payloads are always
    responses. A null html is written as empty and a null url as `about:blank`. Null IDs sort last,
    and rows tied for the smallest ID are all responses. Other columns are ignored, and empty input
    produces no archive files.

    Output rolls over to a new file at `file_bytes`. Files stay hidden until all are complete, and
    files from failed or duplicate task attempts are never committed. Raises `FileExistsError` if
    `folder` already contains visible files or a completed archive.
    """
    output_dir = Folder(pages_df.sparkSession, folder)
    if any(name[0] not in "._" or name == "_SUCCESS" for name in output_dir.names()):
        raise FileExistsError(f"{folder} is not empty")
    output_dir.mark("_STARTED")

    pages_df = pages_df.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        utf8("html").alias("payload"),
        text_key("html").alias("key"),
    )
    can_be_revisited = isnotnull("page_id") & (
        octet_length("payload") >= min_revisit_bytes
    )
    originals_df = (
        pages_df.select(
            "key", when(can_be_revisited, struct("page_id", "url")).alias("page")
        )
        .groupBy("key")
        .agg(F.min("page").alias("original"), F.count("*").alias("count"))
        .where("count > 1")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    records_df = join_skewed(
        pages_df, materialize(originals_df, "originals"), "key", "left"
    ).select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_hidden_files, output_dir.absolute_path(), compress, file_bytes, date
    )
    # Collect only one name per file, and only from the task attempts that Spark accepted.
    for (name,) in records_df.mapInArrow(write_partition, "name string").collect():
        output_dir.rename(f"_{name}", name)
    output_dir.rename("_STARTED", "_SUCCESS")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 32 * 2**20
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into a DataFrame with `RECORD_SCHEMA`.

    `headers` maps lowercase WARC field names to their values. `payload` is the content block
    without its HTTP headers. Its size and base32 SHA-1 are computed on read, except that revisit
    records report those of the original payload. A truncated or corrupt file ends with an
    `UNREADABLE` row at the offset where its record chain breaks. Empty files and folders produce
    no rows. Each task scans `range_bytes` of a file.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files_df = files_df.select(
        col("_metadata.file_path").alias("path"), "length"
    ).where("length > 0")
    ranges_per_file = ceil(col("length") / range_bytes)
    total_ranges, max_ranges = files_df.agg(
        F.sum(ranges_per_file), F.max(ranges_per_file)
    ).first()
    num_partitions = total_ranges or 1

    start = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges_df = files_df.withColumn("start", start)
    ranges_df = ranges_df.withColumn("end", least(col("start") + range_bytes, "length"))
    scanned_df = ranges_df.repartition(num_partitions).mapInArrow(
        partial(_find_candidates, _arrow_schema(_CANDIDATE_SCHEMA)), _CANDIDATE_SCHEMA
    )
    candidates_df = materialize(scanned_df, "warc-candidates")
    reachable_ranges_df = candidates_df.drop("exits").join(
        _find_entry_offsets(candidates_df, range_bytes, max_ranges or 1),
        ["path", "start"],
    )
    read_partition = partial(_read_record_batches, _arrow_schema(RECORD_SCHEMA))
    return reachable_ranges_df.repartition(num_partitions).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _find_entry_offsets(
    candidates_df: DataFrame, range_bytes: int, max_ranges: int
) -> DataFrame:
    """Return the first offset the record chain reaches in each range, as (path, start, entry)."""
    reachable_df = candidates_df.where("start = 0").select(
        "path", col("start").alias("offset")
    )
    jumps_df = candidates_df.select("path", inline(arrays_zip("offsets", "exits")))
    jumps_df = jumps_df.toDF("path", "offset", "target")
    targets_df = (
        jumps_df.select("path", col("target").alias("offset"))
        .union(reachable_df)
        .distinct()
    )
    jumps_df = jumps_df.join(targets_df, ["path", "offset"], "semi")
    for _ in range((max_ranges - 1).bit_length()):
        jumps_df = materialize(jumps_df, "warc-jumps")
        next_offsets_df = reachable_df.join(jumps_df, ["path", "offset"]).select(
            "path", "target"
        )
        reachable_df = materialize(reachable_df.union(next_offsets_df), "warc-reached")
        two_hop_df = jumps_df.join(
            jumps_df.toDF("path", "target", "beyond"), ["path", "target"]
        )
        jumps_df = two_hop_df.select("path", "offset", col("beyond").alias("target"))
    start = col("offset") - col("offset") % range_bytes
    return reachable_df.groupBy("path", start.alias("start")).agg(
        F.min("offset").alias("entry")
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_hidden_files(
    folder: str,
    compress: bool,
    file_bytes: int,
    date: datetime,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (filesystem, path), attempt_id = _resolve_path(folder), uuid.uuid4().hex
    records = (
        warc_records.build_record(**page, date=date, compress=compress)
        for page in _iter_rows(batches)
    )
    for file_index, first_record in zip(count(), records):
        name = f"{attempt_id}-{file_index:05}.warc" + (".gz" if compress else "")
        with filesystem.open_output_stream(
            f"{path}/_{name}", None, buffer_size=2**20
        ) as file:
            for record in chain([first_record], records):
                file.write(record)
                if file.tell() >= file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _resolve_chains(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's chain exit offset and whether it is reachable from `entry_offset`."""
    next_indices = arrays.find(offsets, successors)
    pointers = np.where(next_indices >= 0, next_indices, np.arange(len(offsets)))
    is_reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return successors[pointers], is_reachable


def _find_candidates(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in _iter_rows(batches):
        filesystem, path = _resolve_path(unquote(part["path"]))
        with filesystem.open_input_file(path) as file:
            links = list(
                warc_records.ByteRange(file, part["start"], part["end"]).links()
            )
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        exits, _ = _resolve_chains(offsets, successors, part["start"])
        candidates = {"offsets": offsets, "successors": successors, "exits": exits}
        yield pa.RecordBatch.from_pylist([part | candidates], schema)


def _read_record_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for record in chain.from_iterable(map(_read_range_records, _iter_rows(batches))):
        records.append(record)
        buffered_bytes += 1024 + len(record.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _read_range_records(part: dict) -> Iterator[dict]:
    """Yield the records that start in one byte range and are reachable from its entry offset."""
    offsets, successors = (
        np.array(part[name], np.int64) for name in ("offsets", "successors")
    )
    _, is_reachable = _resolve_chains(offsets, successors, part["entry"])
    full_path = unquote(part["path"])
    filesystem, path = _resolve_path(full_path)
    with filesystem.open_input_file(path) as file:
        byte_range = warc_records.ByteRange(file, part["start"], part["end"])
        for offset in offsets[is_reachable].tolist():
            yield {"path": full_path, "offset": offset, **byte_range.record_at(offset)}
    chain_end = int(successors[is_reachable].max(initial=part["entry"]))
    if chain_end < part["end"]:
        yield {"path": full_path, "offset": chain_end, "record_type": UNREADABLE}
