"""Tests for benchmark decontamination, using synthetic benchmark items."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from switchback.llm import arrays, decontamination
from switchback.llm.decontamination import decontaminate, find_contamination
from tests.building import make_df
from tests.comparing import collect_rows, values
from tests.llm.corpus import (
    to_binary_array,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (9, "two three four"),
    (2, "Ünï"),
    (2, "Ünï"),
    (None, "lost id"),
    (5, None),
]
# Maps each text to its expected (n_words, n_hit, item_ids) for a three-word window.
CASES = {
    "zero ONE, two-three; four!": (5, 4, [9, 10]),
    "three four five three four five": (6, 6, [10]),
    "one two": (2, 0, []),
    "three one two": (3, 0, []),
    "x Ünï ünï_Ünï": (4, 2, [2]),
    "a lost id": (3, 2, []),
    "": (0, 0, []),
    None: (0, 0, []),
    " ".join(words(random.Random(1), 150_000)) + " one two three": (150_003, 3, [10]),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(
        spark,
        {"item_id": "BIGINT", "text": "STRING"},
        ({"item_id": i, "text": text} for i, text in items),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 150])
def test_matches_are_independent_of_broadcast_size_limit(spark, max_broadcast_bytes):
    docs = with_conflicting_columns(
        documents(spark, [*CASES] * 2, ids=[None, 1, 1, *range(3, len(CASES))] * 2),
        "n_hit",
    )
    actual = collect_rows(
        find_contamination(
            docs, benchmark(spark), window=3, max_broadcast_bytes=max_broadcast_bytes
        )
    )
    assert len(actual) == 2 * len(CASES)
    assert all(
        (row["n_words"], row["n_hit"], row["item_ids"]) == CASES[row["text"]]
        for row in actual
    )
    assert all(row["contaminated"] == (row["n_hit"] > 0) for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_removes_contaminated_documents_or_spans(spark):
    docs = with_conflicting_columns(
        documents(spark, ["Keep. One, two, three!\nKeep too", " Clean ", None]),
        "contaminated",
    )
    docs_removed_df, spans_removed_df = (
        decontaminate(docs, benchmark(spark), window=3, remove=mode)
        for mode in ("documents", "spans")
    )
    assert docs_removed_df.columns == spans_removed_df.columns == docs.columns
    assert values(docs_removed_df, "text", "doc_id") == [" Clean ", None]
    assert values(spans_removed_df, "text", "doc_id") == [
        "Keep. Keep too",
        " Clean ",
        None,
    ]
    with pytest.raises(ValueError, match="remove"):
        decontaminate(docs, benchmark(spark), remove="words")


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert values(
        find_contamination(documents(spark, ["one two"]), benchmark(spark, [])), "n_hit"
    ) == [0]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_ngram_hashes = arrays.ngram_hashes
    monkeypatch.setattr(
        arrays,
        "ngram_hashes",
        lambda hashes, n: original_ngram_hashes(hashes, n) & np.uint64(0),
    )
    entries = pa.table(
        {"phrase": to_binary_array(["a b", "c d"]), "n": [2, 2], "items": [[1], [2]]}
    )
    _, spans, items = decontamination._WindowIndex.of(entries).scan(
        to_binary_array(["a c d", "b a", "b"])
    )
    assert spans.to_pylist() == [[{"start": 1, "stop": 3}], [], []]
    assert items.to_pylist() == [[2], [], []]
