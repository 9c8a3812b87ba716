"""Helpers for building small, synthetic text datasets for tests."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "nul\0inside \0\0 and\x1cseparators\x85or\xa0not",
    "İstanbul ΟΔΟΣ Straße ÉTÉ été ǅ",
    "漢字かな交じり文 😀👍🏽 �",
    "it's 1,000.5 -- THEY'LL_say (so)!",
]

_SYLLABLES = "ba ke di lo mu na pe ri so tu vé ña zü".split()
# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "row key count size member class node data text_key spans number load".split()
)


def prose(random: Random, words: int) -> str:
    return " ".join(
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 5)))
        for _ in range(words)
    )


def perturb_words(random: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in random.sample(range(len(words)), num_changes):
        words[index] = prose(random, 1) + "q"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def table(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns for the operators' internal names, `names`, and a dotted name."""
    return df.withColumns(
        {name: lit("extra") for name in (*_INTERNAL_COLUMN_NAMES, *names, "a.b")}
    )
