"""Audits of the stored payloads for column mismatches and schema drift."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode_outer,
    inline,
    isnotnull,
    regexp_replace,
    when,
)

from skyledger.functions.payload import (
    DOCUMENT,
    PAYLOAD_PATHS,
    payload_column,
    with_document,
)
from skyledger.functions.times import month_start
from skyledger.operators.parallelism import ensure_parallelism

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)[\d-][\d.eE+-]*+'


def find_payload_mismatches(raw: DataFrame) -> DataFrame:
    """Return one row per id and column that differs from its payload, or per unusable payload."""
    has_valid_payload = isnotnull(DOCUMENT)
    mismatches = [
        when(has_valid_payload & ~col(name).eqNullSafe(payload_column(name)), name)
        for name in PAYLOAD_PATHS
    ]
    findings = array(*mismatches, when(~has_valid_payload, "raw_payload"))
    return (
        with_document(ensure_parallelism(raw, "id"), "raw_payload")
        .select("id", "city_name", findings.alias("findings"))
        .select("id", explode_outer("findings").alias("column_name"), "city_name")
        .filter("column_name is not null")
    )


def _json_skeleton(payload_col: str) -> Column:
    """Replace string values with empty strings and numbers with 0 in well-formed JSON."""
    strings_masked = regexp_replace(payload_col, _NAME_OR_STRING, "$1$2$3")
    return regexp_replace(strings_masked, _UP_TO_NEXT_NUMBER, r"$1\0")


def _extract_leaves(skeleton_col: str) -> Column:
    """Return a skeleton's distinct leaves, at any depth, as an array of (json_path, json_type)."""

    # Nested functions are serialized with the task, so executors need not import this package.
    def parse_leaves(text: str) -> list[tuple[bytes, str]]:
        json_types = {str: "string", int: "number", bool: "boolean", type(None): "null"}
        leaves = set()
        stack = list(json.loads(text).items())
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack += ((f"{path}.{key}", child) for key, child in value.items())
            elif isinstance(value, list):
                stack += ((f"{path}[]", element) for element in value)
            else:
                leaves.add((path.encode(errors="replace"), json_types[type(value)]))
        return sorted(leaves)

    def parse_batch(batch: pa.Array) -> pa.Array:
        leaf_type = pa.struct({"json_path": pa.string(), "json_type": pa.string()})
        return pa.array(
            [parse_leaves(text or "{}") for text in batch.to_pylist()],
            pa.list_(leaf_type),
        )

    return arrow_udf(
        parse_batch, "array<struct<json_path: string, json_type: string>>"
    )(skeleton_col)


def schema_drift(raw: DataFrame) -> DataFrame:
    """Count the payloads containing each JSON leaf path and type, per ingestion month.

    Payloads differ in their values but share few distinct structures, so they are grouped by JSON
    skeleton first and only the skeletons are flattened.
    """
    payloads_df = ensure_parallelism(
        raw.select("id", "ingestion_timestamp", "raw_payload"), "id"
    )
    skeleton = when(isnotnull(DOCUMENT), _json_skeleton("raw_payload")).alias("outline")
    skeleton_counts_df = (
        with_document(payloads_df, "raw_payload")
        .groupBy(month_start("ingestion_timestamp"), skeleton)
        .agg(
            count("*").alias("rows"),
            F.min("ingestion_timestamp").alias("first_seen_at"),
        )
    )
    return (
        skeleton_counts_df.select("*", inline(_extract_leaves("outline")))
        .groupBy("month_start", "json_path", "json_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )
