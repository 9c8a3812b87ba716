"""Exact substring deduplication using a distributed sparse suffix array.

Shuffling one suffix per byte would move hundreds of times the corpus size. Instead, each byte
window selects a content-defined anchor within itself, about one position in fifty, and only the
suffixes at anchors are sorted, each with its preceding bytes. No matches are lost, because
identical windows select the same anchor.

1. Split texts into overlapping chunks and deduplicate the chunks.
2. Filter out suffixes whose prefix is unique.
3. Range-partition the rest by sampled bounds, which balances partitions even for frequent passages.
4. Sort each partition with multikey quicksort; matching adjacent entries mark repeated spans.
5. Compare the windows at both ends of each partition with those of the other partitions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from skyledger.llm import suffixes
from skyledger.llm.frames import (
    materialize_and_clean_up,
    join_skewed,
    evaluate_once,
    unpack_row,
    materialize,
    text_key,
    utf8,
    pack_row,
    with_computed_columns,
)
from skyledger.operators.parallelism import task_count

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def find_repeats(
    docs: DataFrame,
    length: int = 200,
    text: str = "text",
    piece_bytes: int = 2**16,
    range_suffixes: int = 50_000,
) -> DataFrame:
    """Add `repeated_spans` to `docs`, replacing any existing column with that name.

    Spans are the maximal zero-based [start, end) ranges of UTF-8 bytes covered by `length`-byte
    substrings that also occur at another position, in the same row or a different one. Occurrences
    may overlap, and all of them are marked, including the first.

    Null text is treated as empty, and text shorter than `length` has no spans. Duplicate rows match
    each other and are all returned. No id column is required, and empty input returns an empty
    DataFrame. `piece_bytes` and `range_suffixes` limit task memory and do not affect the result.
    """
    if length < 8:
        raise ValueError("a repeat must be at least 8 bytes long")

    def compute_spans() -> DataFrame:
        chunks = _split_into_chunks(
            docs.select(utf8(text).alias("data")), length, piece_bytes
        )
        matches = _find_repeated_spans(chunks, length, range_suffixes).withColumn(
            "count", lit(1)
        )
        return _merge_spans(_find_duplicate_chunks(chunks).unionByName(matches))

    # Short texts bypass the join: they were not counted, and a frequent one could cause skew.
    is_long = octet_length(utf8(text)) >= length
    long_docs = docs.filter(is_long).select(
        pack_row(), text_key(text).alias("text_key")
    )
    annotated = join_skewed(
        long_docs,
        materialize_and_clean_up(docs.sparkSession, compute_spans, "spans"),
        "text_key",
        "left",
    )
    annotated = annotated.unionByName(
        docs.filter(~is_long).select(pack_row()), allowMissingColumns=True
    )
    return unpack_row(
        annotated, repeated_spans=coalesce("spans", array().cast(_SPANS_TYPE))
    )


def bytes_outside(text: Column | str, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` not covered by `spans`, which must be sorted."""

    def extract_gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], octet_length(data).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return array_join(evaluate_once(utf8(text), extract_gaps), "").cast("binary")


def text_outside(text: Column | str, spans: Column) -> Column:
    """Like `bytes_outside`, but return valid text by also removing partially covered characters."""

    def expand_spans(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            candidates = [offset + step * distance for distance in range(4)]
            is_continuation = [
                data.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf")
                for pos in candidates
            ]
            return coalesce(
                *(when(~flag, pos) for flag, pos in zip(is_continuation, candidates)),
                offset,
            )

        return transform(
            spans,
            lambda span: struct(
                align_to_char_boundary(span["start"], -1).alias("start"),
                align_to_char_boundary(span["end"], 1).alias("end"),
            ),
        )

    return evaluate_once(
        evaluate_once(utf8(text), expand_spans),
        lambda expanded: bytes_outside(text, expanded),
    ).cast("string")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove the spans detected by `find_repeats` from each document's `text`.

    Rows left empty or whitespace-only by the removal are dropped. Rows without repeats are
    unchanged.
    """
    annotated = find_repeats(docs.select(pack_row(), "text"), length)
    has_no_repeats = size("repeated_spans") == 0
    text = when(has_no_repeats, col("row.text"))
    annotated = annotated.withColumn(
        "rest", text.otherwise(text_outside("row.text", annotated.repeated_spans))
    )
    return unpack_row(
        annotated.filter(has_no_repeats | col("rest").rlike(r"\S")), text=col("rest")
    )


def _split_into_chunks(texts: DataFrame, length: int, piece_bytes: int) -> DataFrame:
    """Return overlapping chunks (text_key, offset, key, data); each window is in exactly one."""

    def slice_chunks(data: Column) -> Column:
        starts = sequence(lit(1), octet_length(data) - length + 1, lit(piece_bytes))
        return transform(
            starts, lambda start: data.substr(start, lit(piece_bytes + length - 1))
        )

    key = text_key(col("data").cast("string"))
    chunks = texts.filter(octet_length("data") >= length).withColumn("text_key", key)
    chunks = chunks.select(
        "text_key",
        posexplode(evaluate_once(col("data"), slice_chunks)).alias("n", "data"),
    )
    offset = (col("n").cast("long") * piece_bytes).alias("offset")
    return chunks.select("text_key", offset, key.alias("key"), "data")


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return (text_key, start, end) of duplicate chunks and the `count` of rows with that text."""
    end = (col("offset") + octet_length("data")).alias("end")
    occurrences = chunks.groupBy(
        "text_key", col("offset").alias("start"), end, "key"
    ).count()
    occurrences = materialize(occurrences.withColumnRenamed("count", "rows"), "places")
    duplicate_keys = (
        occurrences.groupBy("key").agg(F.sum("rows").alias("count")).filter("count > 1")
    )
    return join_skewed(occurrences, duplicate_keys, "key").select(
        "text_key", "start", "end", col("rows").alias("count")
    )


def _find_repeated_spans(
    chunks: DataFrame, length: int, range_suffixes: int
) -> DataFrame:
    """Return (text_key, start, end) of spans repeated within or across distinct chunks."""
    distinct_chunks = chunks.groupBy("key").agg(
        F.min(struct("text_key", "offset")).alias("place"), first("data").alias("data")
    )
    anchors = _shared_anchors(distinct_chunks, length)
    num_suffixes = anchors.agg(F.sum(size("anchors"))).first()[0] or 0

    def extract_suffixes(data: Column) -> Column:
        return transform(
            "anchors",
            lambda anchor: struct(
                (col("place.offset") + anchor["at"]).alias("at"),
                data.substr(anchor["first"] + 1, anchor["at"] - anchor["first"]).alias(
                    "before"
                ),
                data.substr(
                    anchor["at"] + 1, anchor["last"] + length - anchor["at"]
                ).alias("suffix"),
            ),
        )

    num_partitions = max(
        task_count(chunks.sparkSession), -(-num_suffixes // range_suffixes)
    )
    matches = (
        distinct_chunks.join(anchors, "key")
        .select("place.text_key", inline(evaluate_once(col("data"), extract_suffixes)))
        .repartitionByRange(num_partitions, "suffix", "text_key", "at")
        .mapInArrow(partial(suffixes.compare_bucket, length), suffixes.MATCHES_SCHEMA)
        .withColumn("window", unhex(sha2("window", 256)))
    )
    matches = materialize(matches, "matches")

    # Each range partition emits a given byte window at most once, so these groups stay small.
    partition_count = count("*").over(Window.partitionBy("window"))
    boundary_matches = (
        matches.filter("window is not null")
        .withColumn("n", partition_count)
        .filter("n > 1")
    )
    return (
        matches.filter("window is null")
        .unionByName(boundary_matches.drop("n"))
        .drop("window")
    )


def _shared_anchors(distinct_chunks: DataFrame, length: int) -> DataFrame:
    """Return, for each chunk `key`, the `anchors` whose prefix occurs more than once."""
    find_anchors = partial(suffixes.find_anchors, length)
    anchors = with_computed_columns(
        distinct_chunks, [col("data")], find_anchors, suffixes.ANCHORS_SCHEMA
    )
    anchors = materialize(anchors.select("key", "anchors"), "anchors").select(
        "key", inline("anchors")
    )
    shared_hashes = materialize(
        anchors.groupBy("hash").count().filter("count > 1"), "leads"
    )
    anchor_list = collect_list(struct("at", "first", "last")).alias("anchors")
    return materialize(
        join_skewed(anchors, shared_hashes, "hash").groupBy("key").agg(anchor_list),
        "shared-anchors",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans` for each `text_key`, keeping its row `count`."""
    window = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        spans.withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("follows_gap").over(window))
        .groupBy("text_key", "run")
        .agg(merged_span.alias("span"), F.max("count").alias("count"))
        .groupBy("text_key")
        .agg(
            sort_array(collect_list("span")).alias("spans"),
            F.max("count").alias("count"),
        )
    )
