"""Tests for cross-entropy difference scoring against brute-force leave-one-out n-gram models."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from switchback.llm import arrays, varints
from switchback.llm.lm_scoring import cross_entropy_difference
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_lm_scores(
    ids: list,
    texts: list,
    target_ids: set,
    order: int,
    min_word_share: float,
    prior_count: float,
) -> list[dict]:
    rows = [(text or "").encode().lower().split() for text in texts]
    word_counts = Counter(word for row in rows for word in row)
    vocab = {
        word
        for word, n in word_counts.items()
        if n >= max(2, min_word_share * word_counts.total())
    }
    rows = [
        ["start"] * order
        + [word if word in vocab else "unknown" for word in row]
        + ["end"]
        for row in rows
    ]
    ngrams_by_row = [
        [tuple(row[end - order : end]) for end in range(order + 1, len(row) + 1)]
        for row in rows
    ]

    def compute_loss(scored_row: int, train_rows: list[int]) -> float:
        train_ngrams = [
            ngram
            for row in train_rows
            if row != scored_row
            for ngram in ngrams_by_row[row]
        ]
        ngram_counts = Counter(
            ngram[-n:] for ngram in train_ngrams for n in range(1, order + 1)
        )
        context_counts = Counter(
            ngram[-n:-1] for ngram in train_ngrams for n in range(2, order + 1)
        )
        smoothing_mass = 0.01 * len(train_ngrams) + 1
        bits = 0.0
        for ngram in ngrams_by_row[scored_row]:
            prob = (ngram_counts[ngram[-1:]] + smoothing_mass / (len(vocab) + 2)) / (
                len(train_ngrams) + smoothing_mass
            )
            for n in range(2, order + 1):
                prob = (ngram_counts[ngram[-n:]] + prior_count * prob) / (
                    context_counts[ngram[-n:-1]] + prior_count
                )
            bits -= math.log2(prob)
        return bits / len(ngrams_by_row[scored_row])

    all_rows = list(range(len(rows)))
    target_rows = [row for row in all_rows if ids[row] in target_ids]
    losses = [
        (compute_loss(row, target_rows), compute_loss(row, all_rows))
        for row in all_rows
    ]
    return [
        {
            "doc_id": ids[row],
            "is_target": row in target_rows,
            "n_tokens": len(ngrams_by_row[row]),
        }
        | {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        for row, (target_loss, background_loss) in enumerate(losses)
    ]


@pytest.mark.parametrize(("order", "block_tokens"), [(1, 10**6), (2, 100), (3, 300)])
def test_losses_do_not_depend_on_blocks_and_shards(spark, order, block_tokens):
    rng = random.Random(1)
    texts = (
        [generate_text(rng, rng.randrange(60), ["ka", "Lo", "lo"]) for _ in range(40)]
        + EDGE_CASE_TEXTS
        + ["ka " * 500] * 3
    )
    ids = [*range(len(texts) - 3), 3, 3, None]
    docs = with_conflicting_columns(documents(spark, texts, ids), "block", "tokens")
    target_ids = [*range(0, 45, 3), 3, 999, None]
    settings = {
        "order": order,
        "min_word_share": 0.004,
        "prior_count": 5.0,
        "block_tokens": block_tokens,
    }
    actual_df = cross_entropy_difference(
        docs, documents(spark, [""] * len(target_ids), target_ids), **settings
    )
    assert_same_rows(
        actual_df,
        brute_force_lm_scores(ids, texts, set(target_ids) - {None}, order, 0.004, 5.0),
    )


def test_word_seen_twice_in_large_corpus_is_in_vocabulary(spark):
    docs = documents(spark, ["ka " * 700_000] * 3 + ["rare pair", "rare pair once"])
    actual = collect_rows(cross_entropy_difference(docs, documents(spark, [])))
    # An empty target gives a uniform model over three words plus the unknown and end-of-text tokens.
    assert [row["target_loss"] for row in actual] == pytest.approx([math.log2(5)] * 5)


@pytest.mark.parametrize("order", [2, 9])
def test_rare_words_are_matched_across_chunks_at_any_ngram_order(spark, order):
    rng = random.Random(3)
    texts = [" ".join(words(rng, 30, 900)) for _ in range(40)]
    texts += texts[:4] + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    ids = [*range(len(texts))]
    actual_df = cross_entropy_difference(
        docs,
        docs.filter("doc_id % 2 = 0"),
        order=order,
        prior_count=5.0,
        block_tokens=50,
    )
    assert_same_rows(
        actual_df, brute_force_lm_scores(ids, texts, set(ids[::2]), order, 0, 5.0)
    )


def test_in_domain_texts_score_lower_regardless_of_length(spark):
    rng = random.Random(2)
    styles = [["ka", "lo", "mi"], ["su", "te", "ran"]]
    texts = [generate_text(rng, 100, styles[i % 2]) for i in range(60)] + [
        generate_text(rng, 90_000, s) for s in styles
    ]
    docs = documents(spark, texts)
    actual = collect_rows(
        cross_entropy_difference(docs, docs.filter("doc_id % 4 = 2")).orderBy("doc_id")
    )
    assert (
        max(row["score"] for row in actual[::2])
        < 0
        < min(row["score"] for row in actual[1::2])
    )
    assert actual[-1]["n_tokens"] == 90_001


def test_empty_target_gives_uniform_model(spark):
    empty_df = documents(spark, [])
    (row,) = collect_rows(
        cross_entropy_difference(documents(spark, ["a a b b c"]), empty_df)
    )
    assert row["target_loss"] == pytest.approx(2)
    assert cross_entropy_difference(empty_df, empty_df).isEmpty()


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=5)),
    st.booleans(),
)
def test_varint_packing_round_trips(rows, ascending):
    flattened = [
        number for row in rows for number in (sorted(row) if ascending else row)
    ]
    bounds = arrays.sizes_to_bounds([len(row) for row in rows])
    packed = varints.pack(np.array(flattened, np.int64), bounds, ascending=ascending)
    unpacked = varints.unpack(pa.chunked_array([packed]), ascending=ascending)
    assert [part.tolist() for part in unpacked] == [flattened, bounds.tolist()]
