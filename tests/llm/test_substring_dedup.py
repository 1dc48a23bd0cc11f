"""Tests for substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from switchback.llm import arrays
from switchback.llm.recompression import window_anchors
from switchback.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)

SYMBOLS = st.integers(0, 2)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(ids: list, texts: list, window: int) -> list[dict]:
    rows = [split(text) for text in texts]
    ngrams_by_row = [
        [tuple(row[start : start + window]) for start in range(len(row) - window + 1)]
        for row in rows
    ]
    counts = Counter(ngram for ngrams in ngrams_by_row for ngram in ngrams)
    results = []
    for doc_id, row, ngrams in zip(ids, rows, ngrams_by_row):
        duplicate_starts = (
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(row) if pos not in removed_positions
        )
        stats = {
            "doc_id": doc_id,
            "n_words": len(row),
            "n_removed": len(removed_positions),
        }
        results.append(stats | {"kept": kept_text, "at": sorted(removed_positions)})
    return results


def assert_matches_brute_force(spark, ids: list, texts: list, window: int) -> None:
    actual = [
        {name: row[name] for name in ("doc_id", "n_words", "n_removed")}
        | {"kept": " ".join(split(row["kept_text"]))}
        | {
            "at": [
                pos
                for span in row["removed_spans"]
                for pos in range(span["start"], span["stop"])
            ]
        }
        for row in collect_rows(
            find_duplicate_spans(documents(spark, texts, ids), window=window)
        )
    ]
    assert_same_rows(actual, brute_force_substring_dedup(ids, texts, window))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(SYMBOLS, min_size=1, max_size=40),
    st.lists(st.lists(SYMBOLS, max_size=30), min_size=4, max_size=4),
)
def test_window_anchor_is_independent_of_context(window, contexts):
    def get_anchor_hash(prefix: list[int], suffix: list[int]) -> int:
        anchors, hashes = window_anchors(
            arrays.hash_integers(np.array(prefix + window + suffix)), len(window)
        )
        return hashes[anchors[len(prefix)]]

    assert (
        get_anchor_hash(*contexts[:2])
        == get_anchor_hash(*contexts[2:])
        == get_anchor_hash([], [])
    )


def test_anchors_are_sparse_and_rarely_collide():
    anchors, hashes = window_anchors(
        arrays.hash_integers(np.random.default_rng(0).zipf(1.2, 50_000)), 35
    )
    unique_anchors = np.unique(anchors)
    assert len(unique_anchors) < len(anchors) / 7
    assert len(np.unique(hashes[unique_anchors])) > 0.98 * len(unique_anchors)


def test_matches_brute_force_on_boundary_lengths_periodic_text_and_edge_cases(spark):
    rng = random.Random(1)
    passage, at_threshold, below_threshold, intra_doc_passage, long_doc = (
        words(rng, n) for n in (120, 35, 34, 50, 120_000)
    )
    rows = [
        words(rng, rng.randrange(30))
        + passage[rng.randrange(60) : rng.randrange(60, 121)]
        for _ in range(40)
    ]
    rows += [
        words(rng, 9) + shared + words(rng, 9)
        for shared in (at_threshold, at_threshold, below_threshold, below_threshold)
    ]
    rows += [
        intra_doc_passage + words(rng, 20) + intra_doc_passage,
        ["x"] * 35,
        ["y"] * 36,
        ["p", "q"] * 18,
        ["r", "s"] * 19,
    ]
    rows += [long_doc, long_doc[90_000:90_040], long_doc[99_970:100_050]]
    rows += [[word.upper() for word in passage], passage[:20], passage[20:40]]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(row) for row in rows
    ] + EDGE_CASE_TEXTS
    duplicate_text = " ".join(words(rng, 40))
    ids = list(range(len(texts)))
    texts += [
        duplicate_text,
        duplicate_text,
        " ".join(words(rng, 40)),
        " ".join(passage[50:]),
        " ".join(words(rng, 50)),
    ]
    assert_matches_brute_force(spark, [*ids, 900, 900, 900, None, None], texts, 35)


@pytest.mark.parametrize("window", [1, 14])
def test_anchor_collisions_in_two_word_vocabulary_do_not_cause_false_positives(
    spark, window
):
    rng = random.Random(2)
    texts = [
        " ".join([*words(rng, rng.randrange(80), n_distinct=2), f"end{i}"])
        for i in range(60)
    ]
    assert_matches_brute_force(spark, list(range(60)), texts, window)


def test_removal_drops_fully_duplicated_rows_and_preserves_remaining_text(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b c", "x\n a b c  y\nz", " k  l ", None, ""]),
        "n_words",
        "kept_text",
    )
    deduplicated_df = remove_duplicate_spans(docs, window=3)
    actual = collect_rows(deduplicated_df.orderBy("doc_id"))
    assert deduplicated_df.columns == docs.columns
    assert [(row["doc_id"], row["text"]) for row in actual] == [
        (1, "x\n y\nz"),
        (2, " k  l "),
        (3, None),
        (4, ""),
    ]
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    actual_df = find_duplicate_spans(
        with_conflicting_columns(documents(spark, []), "n_words")
    )
    assert actual_df.isEmpty() and dict(actual_df.dtypes)["n_words"] == "bigint"
