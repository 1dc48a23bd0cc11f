"""Tests for the toxicity and quality classifiers, trained and evaluated on synthetic texts with invented insults."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from switchback.llm import quality
from switchback.llm.examples import sample_examples
from switchback.llm.toxicity import Sentences, fit_toxicity, score_toxicity
from tests.building import make_df
from tests.comparing import collect_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["zorblat", "quiffnik", "drübbel"]


def make_labelled_df(spark, labels, ids=None):
    ids = range(len(labels)) if ids is None else ids
    return make_df(
        spark,
        {"doc_id": "BIGINT", "mark": "INT"},
        ({"doc_id": doc_id, "mark": label} for doc_id, label in zip(ids, labels)),
    )


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_text(rng, rng.randrange(20, 80)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * len(words))]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    labels = [int(i % 5 == 0) for i in range(300)]
    texts = [
        f"{generate_text(rng, rng.randrange(90))} {rng.choice(INSULTS) * label} {generate_text(rng, 20)}"
        for label in labels
    ]
    docs = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "label", "id"
    )
    return fit_toxicity(
        docs, make_labelled_df(spark, labels + [1, 1, 0, None]), label="mark"
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(2)
    labels = [int(i % 3 > 0) for i in range(300)]
    texts = [
        (
            generate_text(rng, rng.randrange(20, 80))
            if label
            else generate_low_quality_text(rng)
        )
        for label in labels
    ]
    return quality.fit_quality(
        documents(spark, texts + EDGE_CASE_TEXTS),
        make_labelled_df(spark, labels + [1, 0, None]),
        label="mark",
    )


def test_learns_toxic_sentences_from_document_labels(spark, toxicity_model):
    long_text = generate_text(random.Random(3), 100_000)
    texts = [
        "Kalo mi. Su, you Zorblat, te!\nRan ka? Mi drübbel",
        "Kalo mi. Su te.",
        long_text,
        f"{long_text}. Te quiffnik.",
    ]
    actual_rows = collect_rows(
        score_toxicity(
            with_conflicting_columns(documents(spark, texts), "score"), toxicity_model
        ).orderBy("doc_id")
    )
    assert [row["predicted"] for row in actual_rows] == [1, 0, 0, 1]
    flagged_sentences = [
        [sentence["text"] for sentence in row["offending"]] for row in actual_rows
    ]
    assert flagged_sentences == [
        ["Su, you Zorblat, te", "Mi drübbel"],
        [],
        [],
        ["Te quiffnik"],
    ]
    assert [sentence["sentence_no"] for sentence in actual_rows[0]["offending"]] == [
        1,
        3,
    ]
    assert_conflicting_columns_preserved(actual_rows)


def test_document_score_is_noisy_or_of_sentence_scores(toxicity_model):
    sentences = ["kalo zorblat", "mi quiffnik", "su te"]
    scores = toxicity_model.judge(
        to_binary_array([*sentences, "... ".join(sentences)]), 0.7
    )[0]
    assert 1 - scores[-1] == pytest.approx(math.prod(1 - scores[:-1]))
    assert np.diff(
        Sentences(to_binary_array(["", "a. b!? c", "...", "d"])).bounds
    ).tolist() == [0, 3, 0, 1]


def test_quality_model_generalizes_and_rejects_mostly_low_quality_long_text(
    spark, quality_model
):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 50) if i % 2 else generate_low_quality_text(rng)
        for i in range(100)
    ]
    texts.append(
        generate_text(rng, 5000) + " | ".join(generate_text(rng, 100_000).split())
    )
    docs = with_conflicting_columns(documents(spark, texts), "predicted")
    actual_rows = collect_rows(
        quality.score_quality(docs, quality_model).orderBy("doc_id")
    )
    assert sum(row["predicted"] == row["doc_id"] % 2 for row in actual_rows) >= 99
    assert actual_rows[-1]["predicted"] == 0
    assert_conflicting_columns_preserved(actual_rows)


def test_quality_score_is_softmax_of_mean_embedding_logits(quality_model):
    texts = to_binary_array(["kalo | mi", "su su su é", "x"])
    mean_embeddings = np.array(
        [
            weights @ quality_model.vectors[indices]
            for indices, weights in quality._iter_feature_bags(texts)
        ]
    )
    logits = mean_embeddings @ quality_model.output
    expected = 1 / (1 + np.exp(logits[:, 0].astype(float) - logits[:, 1]))
    assert quality_model.scores(texts) == pytest.approx(expected, abs=1e-4)
    assert [
        quality_model.scores(texts[i : i + 1])[0] for i in range(3)
    ] == quality_model.scores(texts).tolist()


def test_edge_case_rows_get_valid_scores(spark, toxicity_model, quality_model):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    toxicity_scores = values(score_toxicity(docs, toxicity_model), "score", "doc_id")
    quality_scores = values(
        quality.score_quality(docs, quality_model), "score", "doc_id"
    )
    assert toxicity_scores[:6] == [0] * 6 and quality_scores[:6] == [0.5] * 6
    assert all(
        scores[::2] == scores[1::2] and 0 <= min(scores) <= max(scores) <= 1
        for scores in (toxicity_scores, quality_scores)
    )


def test_models_trained_on_empty_data_flag_nothing(spark):
    docs = documents(spark, ["kalo zorblat"])
    empty_inputs = (documents(spark, []), make_labelled_df(spark, []))
    toxicity_model = fit_toxicity(*empty_inputs, label="mark")
    quality_model = quality.fit_quality(*empty_inputs, label="mark")
    assert values(score_toxicity(docs, toxicity_model), "score")[0] < 0.01
    assert values(quality.score_quality(docs, quality_model), "score") == [0.5]
    assert score_toxicity(empty_inputs[0], toxicity_model).isEmpty()
    assert quality.score_quality(empty_inputs[0], quality_model).isEmpty()


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    texts = [f"{i:036}" for i in range(200)] + ["x" * 5000] + ["hot"] * 300
    ids = [*range(201)] + [201] * 300
    docs = documents(spark, texts, ids)
    labels_df = make_labelled_df(spark, [1] * 20 + [0] * 180 + [1] * 50)

    def draw_sample(df, max_rows: int, max_bytes: int):
        return sample_examples(
            df,
            labels_df,
            "mark",
            max_rows=max_rows,
            max_bytes=max_bytes,
            doc_id="doc_id",
            text="text",
        )

    byte_limited = draw_sample(docs, 1000, 2000)
    row_limited = draw_sample(docs, 12, 10**6)
    assert np.bincount(byte_limited.labels).tolist() == [10, 10] and np.bincount(
        row_limited.labels
    ).tolist() == [6, 6]
    assert [
        int(text) < 20 for text in byte_limited.texts.to_pylist()
    ] == byte_limited.labels.tolist()
    assert draw_sample(docs.repartition(5), 1000, 2000).texts == byte_limited.texts
