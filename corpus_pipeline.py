"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a session, the previous stage's output, and the data directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last return documents and pass
extra columns through unchanged, regardless of their names. Texts are never truncated, rows are
never dropped for containing nulls, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from skyledger.llm.decontamination import remove_contaminated
from skyledger.llm.frames import materialize_and_clean_up, materialize
from skyledger.llm.jaccard import remove_near_duplicates
from skyledger.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    token_report,
    toxicity_model,
)
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    Null and empty texts are kept. Only the text is scored, so duplicate rows get the same result.
    """
    return remove_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group.

    Null and empty texts never count as duplicates. Null ids sort last, and ties on id are broken
    by the smaller SHA-256 of the text.
    """
    return remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all 200-byte passages that occur more than once, and drop documents left empty.

    Null, empty and shorter texts are unchanged. Duplicate rows count as separate occurrences.
    `n_chars` is updated to the remaining length, unless the text is null.
    """
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return remove_repeats(docs).withColumn("n_chars", n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows get the
    same result.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Null and empty texts have no token ids. Every input row, including duplicates, produces one
    output row. Extra columns are dropped.
    """
    return token_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Only the final output is retained in the shared folder.
    """
    *filter_stages, (last_name, last_stage) = STAGES

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return last_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages, last_name)
