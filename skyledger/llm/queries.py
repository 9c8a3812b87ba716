"""Queries that run the text operators on a data directory and return per-row reports.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text). Large outputs
are reported as SHA-256 digests, so two runs can be compared without storing the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from skyledger.llm import bpe, warc, warc_records
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.frames import materialize, text_key, utf8
from skyledger.llm.jaccard import jaccard_groups
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.notices import FAMILIES
from skyledger.llm.repeats import bytes_outside, find_repeats
from skyledger.llm.sharding import assign_shards, text_size
from skyledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from skyledger.sources.inputs import table_path
from skyledger.sources.scratch import new_folder

SHARDS = 16
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by bytes; identical texts share a shard."""
    doc_sizes = _texts(spark, data_dir).select(
        "doc_id",
        text_size("text").alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        text_key("text").alias("key"),
    )
    sharded = assign_shards(
        materialize(doc_sizes, "sizes"), SHARDS, col("size"), col("key"), col("doc_id")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_report(_texts(spark, data_dir)).drop("token_ids")


def token_report(docs: DataFrame) -> DataFrame:
    """Encode and decode `docs`; return doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids."""
    return bpe.round_trip(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _hash_string_array(col("token_ids").cast("array<string>"), " ").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and links at a 0.8 Jaccard threshold on five-word shingles."""
    return jaccard_groups(_texts(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_string_array(col("item_ids"), ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = new_folder(spark, "archives").path
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    return warc.read_archives(spark, archive_dir).select(
        headers[warc_records.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        headers[warc_records.ORIGINAL_PAGE_ID_HEADER.lower()]
        .cast("long")
        .alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    return score_toxicity(
        _texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_texts(spark, data_dir), train_labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    spans = col("repeated_spans")
    removed_bytes = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return find_repeats(_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(utf8("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(bytes_outside("text", spans), 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the four licence families, and all licences detected."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    family_matches = F.filter("licenses", lambda match: match["notice"] < len(FAMILIES))
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["word"]).alias("first_word"),
        array_max(family_matches["word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _hash_string_array(strings: Column, separator: str) -> Column:
    return sha2(array_join(strings, separator), 256)
