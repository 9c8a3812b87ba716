"""Pipeline tests on a synthetic corpus seeded with one test case per stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from skyledger.llm import bpe
from skyledger.sources.scratch import shared_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    perturb_words,
    table,
    add_conflicting_columns,
)
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, folder, texts: list[tuple], labels: list, items: list) -> str:
    rows = [
        (n, text, None, "test", None if text is None else len(text))
        for n, text in texts
    ]
    for name, df in {
        "documents": table(spark, rows, DOCUMENTS_SCHEMA),
        "labels": table(spark, labels, LABELS_SCHEMA),
        "benchmark": table(spark, items, ITEMS_SCHEMA),
    }.items():
        df.write.parquet(f"{folder.path}/{name}.parquet")
    return folder.path


def test_each_stage_removes_only_targeted_content(spark, folder):
    random = Random(19)
    texts = {n: (prose if n % 5 else insulting)(random, 120) for n in range(200)}
    passage = prose(random, 60)
    benchmark_text = prose(random, 15)
    affixes = {
        n: (f"{prose(random, 40)} {n}", f"{n % 10} and so on") for n in (202, 203)
    }
    texts |= {
        200: texts[1],
        201: perturb_words(random, texts[2], 1),
        **{n: f"{prefix}{passage}{suffix}" for n, (prefix, suffix) in affixes.items()},
        204: f"{prose(random, 50)} {benchmark_text}",
        205: None,
        206: "",
        None: "no id",
    }
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    data_dir = write_corpus(
        spark, folder, [*texts.items(), (3, texts[3])], labels, [(1, benchmark_text)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = [range(0, 200, 5), [200, 201], [], [204]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        if stage is corpus_pipeline.cut_repeats:
            texts |= {n: prefix + suffix for n, (prefix, suffix) in affixes.items()}
        assert docs_df.schema == table(spark, [], DOCUMENTS_SCHEMA).schema
        assert {row.doc_id: row.text for row in docs_df.collect()} == texts
        assert docs_df.filter("not n_chars <=> length(text)").isEmpty()

    expected = (
        bpe.encode(docs_df, bpe.Vocabulary.load())
        .select("doc_id", "token_ids")
        .collect()
    )
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
        "doc_id", "token_ids"
    )
    assert dict(tokens_df.collect()) == dict(expected) and tokens_df.count() == len(
        texts
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_preserves_clean_edge_case_rows_and_conflicting_columns(
    spark, folder, name, stage
):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, prose(Random(20), 60_000)]),
        (None, None),
        (3, "x"),
    ]
    data_dir = write_corpus(
        spark, folder, texts, [(None, None)], [(None, None), (1, "not there")]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = add_conflicting_columns(
        docs_df, "score", "n_hit", "rest", "repeated_spans", "token_ids", "decoded"
    )
    result_df = stage(spark, docs_df, data_dir)
    if name == "tokenization":
        docs_df = docs_df.select("doc_id")
        result_df = result_df.select("doc_id")
    expected_df = docs_df.distinct() if name == "near_duplicates" else docs_df
    assert result_df.columns == docs_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_run_handles_empty_input_and_cleans_up_intermediate_output(
    spark, folder, texts
):
    existing_entries = set(shared_folder(spark).names())
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, folder, texts, [], []))
    assert [row.n_tokens for row in tokens_df.collect()] == [0] * len(texts)
    new_entries = set(shared_folder(spark).names()) - existing_entries
    assert [name.split("-")[0] for name in new_entries] == ["tokenization"]
