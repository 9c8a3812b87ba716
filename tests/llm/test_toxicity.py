"""Tests for the toxicity classifier, using made-up nonsense words as insults."""

from random import Random

import numpy as np
import pytest

from skyledger.llm import gru
from skyledger.llm.toxicity import score_toxicity, train_toxicity, remove_toxic
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, add_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grolfwit", "snarkhob", "blurgish", "krazzled"]


def insulting(random: Random, words: int, insults=INSULTS) -> str:
    tokens = prose(random, words).split()
    for insult in random.choices(insults, k=3):
        tokens.insert(random.randrange(words), insult)
    return " ".join(tokens)


def scores(spark, model, texts) -> list[float]:
    docs = add_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "score"
    )
    return [row.score for row in score_toxicity(docs, model).collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    random = Random(12)
    toxic_flags = [int(n % 5 == 0) for n in range(400)]
    texts = [
        (insulting if label else prose)(random, random.randint(10, 300))
        for label in toxic_flags
    ]
    docs = table(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    )
    labels = [
        *enumerate(toxic_flags),
        (0, 0),
        (1, None),
        (None, 1),
        (400, 1),
        (401, 0),
        (999, 1),
    ]
    return add_conflicting_columns(docs, "toxic", "rank"), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in gru.init_weights(3, 2, random).items()
    }
    windows = random.normal(size=(5, 3, 4))
    logit_grad = random.normal(size=4)
    windows[:, 0] = 1
    windows[3:, 0, 1] = -1
    gradients, input_grad = gru.backward(
        weights, gru.forward(weights, windows, True)[1], logit_grad
    )
    for array, gradient in [
        (windows, input_grad),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                array[index] += delta
                losses.append(gru.forward(weights, windows)[0] @ logit_grad)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_unseen_texts_accurately(spark, model):
    random = Random(13)
    predictions = scores(
        spark,
        model,
        [make_text(random, 150) for make_text in [insulting] * 100 + [prose] * 100],
    )
    assert np.mean(np.array(predictions[:100]) >= 0.3) >= 0.97
    assert np.mean(np.array(predictions[100:]) < 0.3) >= 0.97


def test_character_features_detect_unseen_word_form(spark, model):
    assert scores(spark, model, [insulting(Random(14), 80, ["grolfwitted"])])[0] >= 0.3


def test_detects_toxic_suffix_after_long_clean_text(spark, model):
    random = Random(15)
    clean_text = prose(random, 200_000)
    clean_score, toxic_score = scores(
        spark, model, [clean_text, f"{clean_text} {insulting(random, 60)}"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_texts_score_low_and_are_retained(spark, model):
    assert scores(spark, model, EDGE_CASE_TEXTS)[:3] == [0, 0, 0]
    assert scores(spark, model, []) == []
    docs = add_conflicting_columns(
        table(spark, enumerate([*EDGE_CASE_TEXTS, insulting(Random(1), 40)])), "score"
    )
    filtered_df = remove_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert [row.text for row in filtered_df.collect()] == EDGE_CASE_TEXTS


def test_training_on_bounded_sample_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    first, second = (
        train_toxicity(df, labels, max_rows=120, max_bytes=80_000)
        for df in (docs, docs.repartition(3))
    )
    assert all(
        np.array_equal(first.weights[name], second.weights[name])
        for name in first.weights
    )


@pytest.mark.parametrize("labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    model = train_toxicity(
        table(spark, [(0, "a text")]), table(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, model, ["other words", ""]) == [score, 0]
